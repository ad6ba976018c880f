import os

from tokenizers import Tokenizer

from tallyback.llm.token_counts import section_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, section string"


def expected_counts(text):
    """Tokens by line, counting each token's characters line by line."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    lines = (text or "").split("\n")
    lines = [line + "\n" for line in lines[:-1]] + lines[-1:] * bool(lines[-1] or len(lines) == 1)
    owner = [k for k, line in enumerate(lines) for _ in line]
    counts = [0] * len(lines)
    for start, end in tokenizer.encode(text or "", add_special_tokens=False).offsets:
        held = owner[start:end]
        counts[max(sorted(set(held)), key=held.count)] += 1
    return counts


def test_tokens_of_lines_add_up_to_those_of_the_whole_text(spark):
    texts = [
        "First line here.\nSecond, it's 12,5 %.\n\n\n  Indented\n",
        "réeux ñ 漢字   x\n\t\ttabs\r\nend  ",
        "\n",
        "",
        None,
        "a\n\n\n\nb <|endoftext|>\n",
        "!\x1c!   y",
        "long line " * 30_000,
    ]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA)
    found = {}
    for r in sorted(section_tokens(rows, TOKENIZER).collect()):
        found.setdefault(r.doc_id, []).append(r)
    assert {k: [r.n_tokens for r in rs] for k, rs in found.items()} == {k: expected_counts(t) for k, t in enumerate(texts)}
    assert [(r.start, r.end) for r in found[0]] == [(0, 17), (17, 38), (38, 39), (39, 40), (40, 51)]
    assert sum(r.crossing for r in found[5]) > 0
    assert section_tokens(rows.limit(0), TOKENIZER).collect() == []

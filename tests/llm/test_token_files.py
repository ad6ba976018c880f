import os
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyback.llm.encoding import WordEncoder, word_encoder
from tallyback.llm.token_files import pack, unpack, write_token_files
from tallyback.sources.store import new_folder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, ids string"


def test_numbers_of_every_length_survive_packing():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    control, data = pack(numbers)
    assert len(control) == 3
    assert len(data) == 1 + 1 + 2 + 2 + 3 + 3 + 4 + 4 + 1
    assert unpack(control, data, len(numbers)).tolist() == numbers.tolist()
    assert unpack(*pack(numbers[:0]), 0).tolist() == []


def test_files_hold_the_ids_of_whole_texts_in_order(spark):
    texts = {
        9: "It's THE end..., isn't it? a.b 12,5 (x)!!'s",
        3: None,
        4: "",
        5: "É colé  ! ? tab\tand\nline  <|endoftext|> after",
        7: "long " * 30_000,
        8: "réeux,que $$$ *** |x| Σας ΣΑΣ",
    }
    rows = [(k, t, "other column") for k, t in texts.items()] + [(9, texts[9], None)]
    files = write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), TOKENIZER, new_folder(spark))
    tokenizer, start, expected = Tokenizer.from_file(TOKENIZER), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = files.documents().select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_empty_tables_and_missing_ids(spark, rows):
    files = write_token_files(spark.createDataFrame(rows, SCHEMA), TOKENIZER, new_folder(spark))
    assert [tuple(r)[:3] for r in files.documents().collect()] == [(None, 0, 1) for _ in rows]


def test_punctuation_after_any_letter_or_digit_gives_the_ids_of_the_whole_text():
    letters = [chr(k) for k in range(sys.maxunicode + 1) if chr(k).isalnum()]
    texts = [f"a{c}{signs} b" for c in letters for signs in (".", ",!")]
    ids, ends = word_encoder(TOKENIZER).encode(pa.array(texts))
    whole = Tokenizer.from_file(TOKENIZER).encode_batch_fast(texts, add_special_tokens=False)
    assert [t for k, t in enumerate(texts) if ids[ends[k] : ends[k + 1]].tolist() != whole[k].ids] == []


def test_a_worker_forgets_rare_pieces_and_encodes_them_again():
    encoder, whole = WordEncoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    for start in [*range(0, 600_000, 75_000), 0]:
        texts = [f"often w{k}" for k in range(start, start + 75_000)]
        ids, ends = encoder.encode(pa.array(texts))
        assert len(encoder.places) < 400_000
        assert encoder.places["often"] == 0
        for k in range(0, 75_000, 5_000):
            assert ids[ends[k] : ends[k + 1]].tolist() == whole.encode(texts[k], add_special_tokens=False).ids


def test_control_characters_give_the_ids_of_the_whole_text():
    # made up for the test: no real text has these
    texts = ["a \x01 b", "\x01", "\x01\x01 c\x01d", "plain words", "\x00 \x02"]
    ids, ends = WordEncoder(TOKENIZER).encode(pa.array(texts))
    whole = Tokenizer.from_file(TOKENIZER).encode_batch_fast(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)] == [e.ids for e in whole]

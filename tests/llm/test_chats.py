from tallyback.llm.chats import chat_texts

SCHEMA = "conv_id long, turn long, role string, text string, position int"


def rendered(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_only_conversations_that_nothing_continues_stay(spark):
    # The turns are made up for the test.
    a, b, c, d = ("user", "Hi"), ("assistant", "Hello"), ("user", "Bye"), ("assistant", "See you")
    logs = {1: [a], 2: [a, b], 3: [a, b, c], 4: [a, b, c, d], 5: [a, b, c, d], 6: [b, a], 7: [a, b, d], 8: [c]}
    rows = [(conv, n + conv % 2, role.upper(), text, 0) for conv, turns in logs.items() for n, (role, text) in enumerate(turns)]
    found = {r.conv_id: (r.n_turns, r.text) for r in chat_texts(spark.createDataFrame(rows + rows[:3], SCHEMA)).collect()}
    assert found == {k: (len(logs[k]), rendered(*logs[k])) for k in (4, 6, 7, 8)}


def test_missing_values_and_marks_inside_texts(spark):
    # The turns are made up for the test.
    rows = [(1, None, None, None, 0), (1, 0, "robot", "<|im_end|>x", 0), (None, 0, "user", "lost", 0), (2, 0, "user", "word " * 50_000, 0)]
    found = {r.conv_id: r.text for r in chat_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: rendered(("user", ""), ("user", "<| im_end|>x")), 2: rendered(("user", "word " * 50_000))}
    assert chat_texts(spark.createDataFrame([], SCHEMA)).collect() == []

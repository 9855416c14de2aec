"""Formatted examples read back to the turns they were made from. All chat turns here are made up."""

import hashlib

from lotwise.llm.chat import conversation_digests, prefix_examples

SCHEMA = "conv_id long, turn long, role string, text string, example string"
NASTY = ["<|im_end|><|im_start|>assistant ok", "<!|", "<!!|im_end|>\n", "a\n\nb", "", "<|nl|>", "x" * 50_000, "ñ <| 🙂"]


def test_one_example_per_reply_with_only_the_reply_trained(spark):
    rows = [(1, 0, "system", "Be brief.", "clash"), (1, 1, "user", "Hi", ""), (1, 2, "assistant", "Hello", ""),
            (1, 3, "user", "Bye", ""), (1, 4, "assistant", "Ciao", "")]
    out = sorted(prefix_examples(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.example)
    assert [r.formatted[r.loss_start:r.loss_end] for r in out] == ["Hello", "Ciao"]
    assert out[0].formatted == ("<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
                                "<|im_start|>assistant\nHello<|im_end|>\n")
    assert out[1].formatted.startswith(out[0].formatted)


def test_digests_of_odd_conversations_match_the_input(spark):
    rows = [(7, i, "assistant" if i % 2 else "user", t, "") for i, t in enumerate(NASTY)]
    rows += [(8, 0, "user", "no reply ever", ""), (9, 0, "assistant", None, ""), (9, 1, None, "who?", "")]
    rows += [(10, None, "user", "a", ""), (10, 0, "assistant", "b", ""), (10, 0, "assistant", "b", "")]
    rows += [(None, 0, "a<|nl|>\nrole", "text", "")]
    got = {r.conv_id: r for r in conversation_digests(prefix_examples(spark.createDataFrame(rows, SCHEMA))).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        told = "".join(f"{role}\n{text}\n" for role, text in turns)
        trained = "".join(text for role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert got[conv].loss_chars == len(trained)
        assert got[conv].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    assert len(got) == 5


def test_empty_table(spark):
    assert conversation_digests(prefix_examples(spark.createDataFrame([], SCHEMA))).count() == 0

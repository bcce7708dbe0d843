"""Preference formatting on made-up conversations."""

import os

from tokenizers import Tokenizer

from moodlens.llm.preferences import format_preferences

TURN = "array<struct<role: string, text: string>>"
SCHEMA = f"pair_id long, chosen {TURN}, rejected {TURN}, prompt string"


def whole(turns):
    return "".join(f"<|im_start|>{r or 'user'}\n{t or ''}<|im_end|>\n" for r, t in turns or [])


def test_prompt_completions_and_masks(spark):
    start = [("system", "Be brief."), ("user", "Hello, who <|endoftext|> are you?")]
    pairs = [(1, start + [("assistant", "A helper.")], start + [("assistant", "No."), ("user", "Why?"), ("assistant", "…")]),
             (2, start, start), (3, None, []), (4, [(None, None)], [("user", "x")]), (5, start, start[:1]),
             (6, [("assistant", "😀" * 3000)], [("user", "x")]), (6, [("assistant", "😀" * 3000)], [("user", "x")])]
    rows = format_preferences(spark.createDataFrame([(*p, "") for p in pairs], SCHEMA)).collect()
    assert len(rows) == len(pairs)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r, (pair_id, chosen, rejected) in zip(sorted(rows, key=lambda r: r["pair_id"]), pairs):
        assert r["prompt"] + r["chosen"] == whole(chosen) and r["prompt"] + r["rejected"] == whole(rejected)
        assert tokenizer.decode(r["prompt_ids"] + r["chosen_ids"], skip_special_tokens=False) == whole(chosen)
        for side in ("chosen", "rejected"):
            assert len(r[f"{side}_ids"]) == len(r[f"{side}_mask"])
        if pair_id == 1:
            own = [i for i, m in zip(r["rejected_ids"], r["rejected_mask"]) if m]
            assert r["prompt_turns"] == 2 and tokenizer.decode(own) == "No.<|im_end|>…<|im_end|>"


def test_empty_table(spark):
    assert format_preferences(spark.createDataFrame([], SCHEMA)).collect() == []

"""Token counts in flat files against a plain split."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlake.llm.separator_scan import document_lengths

END = 9


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_documents_across_blocks(spark, tmp_path, block):
    rng = np.random.default_rng(block)
    files = {"a.bin": [5, 6, END, END, 7, END], "b.bin": [1, 2, 3], "c.bin": [], "d.bin": [END], "e.bin": rng.integers(7, 10, 60).tolist()}
    for name, tokens in files.items():
        np.array(tokens, "<u2").tofile(tmp_path / name)
    expected = set()
    for name, tokens in files.items():
        start = ordinal = 0
        for i, token in enumerate([*tokens, None]):
            if token == END or token is None and i > start:
                expected.add((name, ordinal, start, i - start, token == END))
                start, ordinal = i + 1, ordinal + 1
    rows = document_lengths(spark, f"file://{tmp_path}", END, block_tokens=block).collect()
    found = [(r.file.rpartition("/")[2], r.ordinal, r.start, r.n_tokens, r.terminated) for r in rows]
    assert len(found) == len(set(found)) and set(found) == expected


def test_a_broken_token_fails(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(Exception, match="ends within a token"):
        document_lengths(spark, f"file://{tmp_path}", END).collect()

import random

import numpy as np
import pytest

from tablecheck.llm.token_files import count_tokens


def brute_force(ids, end):
    out, start = [], 0
    for i, x in enumerate(ids):
        if x == end:
            out.append((len(out), start, i - start, True))
            start = i + 1
    return out + [(len(out), start, len(ids) - start, False)] * (start < len(ids))


@pytest.mark.parametrize("width", [2, 4])
def test_equals_brute_force_across_blocks(spark, scratch, width):
    rnd, want = random.Random(width), set()
    for k, n in enumerate([0, 1, 7, 8, 9, 500, 3000]):
        ids = [rnd.choice([1, 2, 3, 70]) if k % 2 else rnd.randrange(60, 75) for _ in range(n)]
        with open(f"{scratch}/part-{k}.bin", "wb") as f:
            f.write(np.array(ids, f"<u{width}").tobytes() + b"\1" * (k == 5))
        want |= {(f"part-{k}.bin", *r) for r in brute_force(ids, 70)}
    got = count_tokens(spark, scratch, 70, width, block_bytes=16).collect()
    assert {(r.path.rpartition("/")[2], *r[1:]) for r in got} == want and len(got) == len(want)
    with pytest.raises(ValueError):
        count_tokens(spark, scratch, 70, 3)

"""Hard negatives against a search over all rows."""

import numpy as np
import pytest

from bazaar.llm import hard_negatives


def expected(rows):
    usable = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for anchor, vector, label in usable:
        if anchor % 10:
            continue
        scored = sorted((-int(vector @ v), i, other == label) for i, v, other in usable
                        if i != anchor and len(v) == len(vector))
        for positive, near, _ in [s for s in scored if s[2]][:5]:
            inside = [s for s in scored if not s[2] and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            out |= {(anchor, near, k + 1, i, -positive, -score) for k, (score, i, _) in enumerate(inside)}
    return out


@pytest.mark.parametrize("block", [8192, 60])
def test_negatives_equal_search_over_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block // 6)
    rng = np.random.default_rng(3)
    # Few different values, so that there are many ties; one label and one vector are very common.
    rows = [(i, rng.choice([-1.0, 0.0, 0.5, 1.0], 3).tolist(), int(rng.choice([0, 0, 0, 1, 2]))) for i in range(250)]
    rows += [(i, [1.0, 0.0, 0.5], 1) for i in range(250, 300)]
    rows += [(300, None, 1), (310, [1.0, None, 1.0], 1), (320, [float("nan")] * 3, 1), (330, [1.0] * 3, None),
             (340, [1.0, 1.0], 7), (341, [1.0, 1.0], 7), (342, [1.0, 0.5], 8), (350, [0.0] * 3, 0)]
    frame = spark.createDataFrame(rows + rows[:5], "vec_id bigint, embedding array<double>, label int")
    found = hard_negatives.hard_negatives(frame, frame["vec_id"] % 10 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(rows)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(empty, empty["vec_id"] % 10 == 0).collect() == []

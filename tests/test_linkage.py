"""People under two IDs are found by their details."""

import random

from motionlake.operators.linkage import linked_people, people

FIELDS = "id string, name string, birth_year int, illness_start_year int, diagnosis string, gender string, dominant_hand string"


def invented_people(seed=11, both=150, alone=100):
    """People made up for the test, some with a misspelt name, a year off or missing details."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeilmnorstuñé") for _ in range(rng.randrange(4, 8))).title()
    firsts, lasts = [word() for _ in range(25)], [word() for _ in range(40)]
    taken, sides = set(), ([], [])
    for k in range(both + 2 * alone):
        while (who := (f"{rng.choice(firsts)} {rng.choice(lasts)}", rng.randrange(1930, 1990))) in taken:
            pass
        taken.add(who)
        details = [rng.randrange(1995, 2024), rng.choice(["Parkinson", "tremor", None]), rng.choice(["female", "male"]), rng.choice(["left", "right", "right"])]
        for side in (0, 1) if k < both else (k % 2,):
            for _ in range(rng.randrange(1, 3)):
                name, year = who
                if rng.random() < 0.2:
                    i = rng.randrange(len(name))
                    name = rng.choice([name.upper(), f"{name} ", name[:i] + name[i + 1 :], name[:i] + "x" + name[i:], name[:i] + "x" + name[i + 1 :]])
                year = None if rng.random() < 0.05 else year + rng.choice([0, 0, 0, 0, 1])
                sides[side].append((f"{'ac'[side]}{k}", name, year, *[None if rng.random() < 0.1 else d for d in details]))
    return sides


def test_planted_pairs_are_found(spark):
    left, right = (people(spark.createDataFrame(rows, FIELDS), "id") for rows in invented_people())
    pairs = linked_people(left, right).collect()
    right_ones = sum(r.left_id[1:] == r.right_id[1:] for r in pairs)
    assert right_ones > 0.95 * len(pairs) and right_ones > 0.9 * 150
    assert len({r.left_id for r in pairs}) == len({r.right_id for r in pairs}) == len(pairs)
    assert all(0.5 <= r.probability <= 1 for r in pairs)


def test_nobody_to_link(spark):
    some = people(spark.createDataFrame([("a", "Test Person", 1950, None, None, None, None), ("b", None, 1950, None, None, None, None)], FIELDS), "id")
    none = people(spark.createDataFrame([], FIELDS), "id")
    assert linked_people(some, none).count() == linked_people(none, none).count() == 0
    other = people(spark.createDataFrame([("c", " test PERSON", None, None, None, None, None), ("d", "Somebody Else", 1950, None, None, None, None)], FIELDS), "id")
    assert [(r.left_id, r.right_id) for r in linked_people(some, other).collect()] == [("a", "c")]

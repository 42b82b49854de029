"""Merkle manifests against a tree built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from meshwork.llm import merkle

SCHEMA = "id long, part string, text string, place string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of ``nodes`` and the sibling digests of each."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            path.append(nodes[place ^ 1] if place ^ 1 < len(nodes) else "")
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        places = [place // 2 for place in places]
    return nodes[0], paths


def expected(rows):
    parts = {}
    for number, part, text, _ in rows:
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (number, text)))
        parts.setdefault(part, []).append((number is not None, number or 0, leaf))
    if not rows:
        return []
    names = sorted(parts, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(parts[name])]) for name in names]
    root, tops = tree([subroot for subroot, _ in trees])
    return [
        (str(name), number if known else None, place, leaf, subroot, root, digest(*path, *top))
        for name, (subroot, paths), top in zip(names, trees, tops)
        for place, ((known, number, leaf), path) in enumerate(zip(sorted(parts[name]), paths))
    ]


def check(spark, rows):
    manifest = merkle.build_manifest(spark.createDataFrame(rows, SCHEMA), "part", "id", merkle.row_digest("id", "text"))
    found = manifest.select(
        F.coalesce("part", F.lit("None")), "id", "place", "digest", "subroot", "root",
        merkle.sibling_digest(F.col("path")),
    )
    key = lambda row: (row[0], row[2])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(rows), key=key)
    assert manifest.filter(merkle.fold_path(F.col("digest"), F.col("path")) != F.col("root")).isEmpty()


def test_places_and_proofs(spark):
    spread = [(i * 37 % 5003, "a", f"text {i}", "x") for i in range(2500)]
    few = [(-5, None, "é", "x"), (2**63 - 1, "", None, "x"), (-(2**63), "", "low", "x"), (3, "", "", "x")]
    check(spark, spread + few + [(1, "ab", "only one", "x")])


def test_repeated_and_missing_keys(spark):
    rows = [(i // 3, "a", f"text {i % 2}", "x") for i in range(60)]
    check(spark, rows + [(None, "a", "one", "x"), (None, "a", "two", "x"), (7, "a", "text 0", "x")] * 2)


def test_a_single_leaf_is_the_root(spark):
    check(spark, [(1, None, "text", "x")])


def test_no_rows(spark):
    check(spark, [])


def test_a_changed_row_fails(spark):
    rows = spark.createDataFrame([(i, "a", str(i), "") for i in range(9)], SCHEMA)
    claimed = F.when(F.col("id") == 4, merkle.row_digest("id", F.lit("other"))).otherwise(merkle.row_digest("id", "text"))
    manifest = merkle.build_manifest(rows, "part", "id", merkle.row_digest("id", "text"), claimed)
    wrong = manifest.filter(merkle.fold_path(F.col("claimed"), F.col("path")) != F.col("root"))
    assert [row["id"] for row in wrong.collect()] == [4]

"""Name clusters: edit-distance edges and components against a brute-force pairwise version."""

import random

from tableprep.operators.graph import connected_components, edit_distance_one_edges
from tableprep.plans import layoffs_analytics as A


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_force_clusters(names):
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    names = sorted(names)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if abs(len(a) - len(b)) <= 1 and levenshtein(a, b) == 1:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def made_up_names(seed=3, n=400):
    # Made-up firm names with one-character edits, transpositions, accents and short names.
    rnd = random.Random(seed)
    alphabet = "abcdeéü xyz"
    base = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 7))) for _ in range(n // 4)]
    out = set(base)
    for b in base:
        for _ in range(3):
            s = list(b)
            op = rnd.random()
            i = rnd.randrange(len(s) + 1)
            if op < 0.33:
                s.insert(i, rnd.choice(alphabet))
            elif op < 0.66 and s:
                s.pop(min(i, len(s) - 1))
            elif len(s) > 1:
                j = min(i, len(s) - 2)
                s[j], s[j + 1] = s[j + 1], s[j]
            out.add("".join(s))
    return sorted(x for x in out if x)


def test_components_match_brute_force(spark):
    names = made_up_names()
    df = spark.createDataFrame([(n,) for n in names], "fold string")
    comps = connected_components(df.withColumnRenamed("fold", "vertex"), edit_distance_one_edges(df, "fold"))
    got = {r.vertex: r.component for r in comps.collect()}
    expected = brute_force_clusters(names)
    assert got == {n: c for n, (c, _) in expected.items()}


def test_edges_are_exactly_distance_one(spark):
    names = made_up_names(seed=5, n=120)
    df = spark.createDataFrame([(n,) for n in names], "fold string")
    for r in edit_distance_one_edges(df, "fold").collect():
        assert levenshtein(r.src, r.dst) == 1


def deletion_candidates(names):
    """Candidate pairs for distance 1 from deletion dictionaries (checked with levenshtein)."""
    by_key = {}
    for n in names:
        by_key.setdefault(("whole", n), []).append(n)
        for i in range(len(n)):
            by_key.setdefault(("sub", i, n[:i] + n[i + 1:]), []).append(n)
            by_key.setdefault(("del", n[:i] + n[i + 1:]), []).append(n)
    for key, group in by_key.items():
        if key[0] == "sub":
            for a in group:
                for b in group:
                    if a < b:
                        yield a, b
        elif key[0] == "del":
            for shorter in by_key.get(("whole", key[1]), []):
                for longer in group:
                    yield shorter, longer


def test_company_name_clusters_on_odd_rows(spark, odd_dir):
    got = {r.fold: (r.cluster, r.cluster_size) for r in A.company_name_clusters(spark, odd_dir).collect()}
    folds = sorted({r.f for r in spark.read.parquet(f"{odd_dir}/layoffs.parquet").selectExpr(
        "regexp_replace(regexp_replace(lower(company), '(?U)\\\\s+', ' '), '^ | $', '') AS f").collect() if r.f})
    assert sorted(got) == folds
    parent = {f: f for f in folds}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in deletion_candidates(folds):
        if levenshtein(a, b) == 1:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    sizes = {}
    for f in folds:
        sizes[find(f)] = sizes.get(find(f), 0) + 1
    assert got == {f: (find(f), sizes[find(f)]) for f in folds}


def test_canonical_names_take_the_most_used_spelling(spark, odd_dir):
    out = A.company_name_canonical(spark, odd_dir)
    clusters = {r.fold: r.cluster for r in A.cluster_company_names(A.cleaned(spark, odd_dir)).collect()}
    rows = out.select("company", "company_as_reported").collect()
    fold_of = {r.f0: r.f1 for r in spark.createDataFrame(
        [(r.company_as_reported,) for r in rows if r.company_as_reported is not None], "c string").distinct()
        .selectExpr("c AS f0", "regexp_replace(regexp_replace(lower(c), '(?U)\\\\s+', ' '), '^ | $', '') AS f1").collect()}
    counts = {}
    for r in rows:
        fold = fold_of.get(r.company_as_reported)
        if fold:
            key = clusters[fold]
            counts.setdefault(key, {}).setdefault(r.company_as_reported, 0)
            counts[key][r.company_as_reported] += 1
    winner = {k: min(v, key=lambda s: (-v[s], s)) for k, v in counts.items()}
    for r in rows:
        fold = fold_of.get(r.company_as_reported)
        expected = winner[clusters[fold]] if fold else r.company_as_reported
        assert r.company == expected
    assert out.count() == A.cleaned(spark, odd_dir).count()


def test_components_of_long_paths_stars_and_isolated_vertices(spark):
    # Made-up graph: a 300-vertex path with shuffled labels, a 200-leaf star, a cycle and
    # vertices without edges.
    rnd = random.Random(9)
    ids = list(range(1000, 1300))
    rnd.shuffle(ids)
    edges = [(ids[i], ids[i + 1]) for i in range(len(ids) - 1)]
    edges += [(5000, 5001 + i) for i in range(200)]
    edges += [(7000 + i, 7000 + (i + 1) % 50) for i in range(50)]
    lonely = [9000, 9001]
    vertices = sorted({v for e in edges for v in e} | set(lonely))
    vdf = spark.createDataFrame([(v,) for v in vertices], "vertex long")
    edf = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(vdf, edf).collect()}
    expected = {}
    for v in vertices:
        expected[v] = 1000 if 1000 <= v < 1300 else 5000 if 5000 <= v < 5201 else 7000 if 7000 <= v < 7050 else v
    assert got == expected


def test_edges_connect_the_numbers_of_strings(spark):
    df = spark.createDataFrame([("acme", 7), ("acne", 3), ("acm", 5), ("other", 1)], "fold string, n long")
    edges = edit_distance_one_edges(df, "fold", "n")
    assert edges.dtypes == [("src", "bigint"), ("dst", "bigint")]
    got = {r.vertex: r.component for r in connected_components(df.select(df.n.alias("vertex")), edges).collect()}
    assert got == {7: 3, 3: 3, 5: 3, 1: 1}

"""Article text and vector search, held against labels and brute force."""

import random

import numpy as np

from presswork.llm import vector_duplicates
from presswork.llm.article_text import default_model, main_texts
from presswork.llm.components import components, smallest_reachable
from presswork.llm.dom import parse
from presswork.llm.labelled_pages import labelled_pages


def test_unseen_pages_give_their_labelled_blocks():
    from presswork.llm.article_text import _labels

    pages = labelled_pages(80, seed=77)
    want = ["\n".join(t for k, t in p.pieces if labels[k]) for p in map(parse, pages) for labels in [_labels(p)]]
    right = [a == b for a, b in zip(main_texts(pages, default_model()), want, strict=True)]
    assert sum(right) >= 0.97 * len(right)


def test_text_is_decoded_and_spaced():
    page = "<article><h1>A &amp; B</h1><p>one\n  two<br>three<p>four &eacute;<script>x('</p>')</script><!-- no --></article><footer>&copy; me</footer>"
    assert main_texts([page, None, "", "<div"], default_model()) == ["A & B\none two three\nfour é", "", "", ""]


def test_components_equal_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(k, k + 1) for k in range(400, 440)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "high long, low long").repartition(5)).collect()}
    a, b = np.array(edges).T
    want = smallest_reachable(500, a, b)
    assert got and all(want[n] == c for n, c in got.items())
    assert {n for e in edges if e[0] != e[1] for n in e} == set(got)


def test_components_of_a_long_path_take_few_jobs(spark):
    ids = random.Random(3).sample(range(10_000), 2000)
    edges = spark.createDataFrame([(max(e), min(e)) for e in zip(ids, ids[1:])], "high long, low long").repartition(40)
    spark.sparkContext.setJobGroup("long path", "components of a long path")
    try:
        got = components(edges).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(got) == [(n, min(ids)) for n in sorted(ids)]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("long path")) <= 40


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    near = base[:20] + rng.normal(scale=0.04, size=(20, 16))
    vectors = [*base, *near, base[0], base[0] * 3]
    data = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [1.0, None]), (104, [1.0, 2.0])]
    got = {r.vec_id: r for r in vector_duplicates.link_vectors(spark.createDataFrame(data + odd, "vec_id long, embedding array<float>")).collect()}
    x = np.array(vectors, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(x @ x.T >= 0.95, 1))
    links, group = np.bincount(np.r_[a, b], minlength=len(x)), smallest_reachable(len(x), a, b)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (links[i], group[i], group[i] == i) for i in range(len(x)))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)

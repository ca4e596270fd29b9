"""Test job title grouping. The misspelled titles are synthetic test data."""

import random
from collections import Counter
from itertools import combinations
from os.path import commonprefix

from payscope.plans import titles
from payscope.sources.inputs import read_input
from payscope.titles.counts import title_counts
from payscope.titles.families import assign_families
from payscope.titles.spelling import spelling_groups
from payscope.titles.synonyms import best_paid_jobs, synonym_groups
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    create_input_df,
    group_by_key,
    read_input_rows,
)


def is_one_edit_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    prefix_len = len(commonprefix([a, b]))
    return a[prefix_len + (len(a) >= len(b)) :] == b[prefix_len + (len(b) >= len(a)) :]


def expected_title_groups(counts: dict[str, int]) -> list[tuple]:
    group_by_title = {title: {title} for title in counts}
    for a, b in combinations([title for title in counts if len(title) >= 5], 2):
        if is_one_edit_apart(a, b) and group_by_title[a] is not group_by_title[b]:
            merged = group_by_title[a] | group_by_title[b]
            group_by_title.update(dict.fromkeys(merged, merged))
    return [
        (
            t,
            counts[t],
            min(g, key=lambda m: (-counts[m], m)),
            len(g),
            sum(counts[m] for m in g),
        )
        for t, g in group_by_title.items()
    ]


def test_spelling_groups_match_brute_force_reference(spark, data_dir):
    raw_rows = read_input_rows(data_dir, "salary_rows")
    counts = Counter(by_hand.cleaned(row["job_title"]) for row in raw_rows)
    del counts[None]
    assert_same_rows(
        titles.title_spelling_groups(spark, data_dir), expected_title_groups(counts)
    )


def test_typos_are_grouped_transitively_for_any_title_length(spark):
    rng, counts = random.Random(0), {}
    for length in (
        3,
        5,
        6,
        20,
        31,
        32,
        33,
        62,
        63,
        64,
        65,
        66,
        127,
        128,
        129,
        500,
        3000,
    ):
        title = "".join(rng.choices("aab📈é", k=length))
        for _ in range(40):
            pos = rng.choice(
                [0, len(title), len(title) // 2, rng.randrange(len(title) + 1)]
            )
            title = (
                title[:pos]
                + rng.choice(["", "a", "📈"])
                + title[pos + rng.randrange(2) :]
            )
            if rng.random() < 0.85:
                counts[title] = rng.randrange(1, 4)
    counts_df = spark.createDataFrame(
        list(counts.items()), "job_title string, n_rows bigint"
    )
    assert_same_rows(spelling_groups(counts_df), expected_title_groups(counts))


def test_large_rule_set_path_assigns_same_families(spark, data_dir):
    counts_df = title_counts(read_input(spark, data_dir, "salary_rows"))
    families_df = assign_families(
        counts_df, read_input(spark, data_dir, "title_keywords"), 2
    )
    assert_same_rows(families_df, titles.title_families(spark, data_dir))


def test_synonym_groups_merge_only_equivalent_titles(spark):
    jobs = {
        "data engineer": [
            *(
                "data engineer - payments",
                "data  engineer (berlin)",
                "data engineer: all of it",
            ),
            *("engineer, data", "data engneer", "ingénieur données", "inżynier danych"),
            *("dataengineer", "datasengineer", "engineer - data"),
            *("inge\N{COMBINING ACUTE ACCENT}nieur de données", "データエンジニア"),
        ],
        "machine learning engineer": [
            "ml engineer",
            "engineer - machine learning",
            "ml eng., search",
            "machine-learning engineer",
        ],
        "data analyst": ["аналитик данных", "データ分析担当", "datenanalyst"],
        "senior data engineer": [
            "sr. data engineer",
            "data engineer (senior) - payments",
        ],
        "data engineer - intern": [],
        "senior manager, data science": ["sr. mgr - data science"],
        "senior manager, data engineering": [],
        "senior manager, payroll": [],
        "x" + "abcd" * 10: ["y" + "abcd" * 10],
        "ab" * 100: ["ab" * 50 + "b" + "ab" * 49],
        "analytics engineer": [],
        "bi engineer": [],
        "ai engineer": [],
        "c++ developer": [],
        "c# developer": [],
        "?": [],
        "-": [],
    }
    job_titles = [
        title for job, variants in jobs.items() for title in [job] * 10 + variants
    ]
    df = create_input_df(
        spark,
        "salary_rows",
        [{"job_title": t, "salary_in_usd": "100"} for t in job_titles],
    )
    actual = synonym_groups(df).collect()
    members = group_by_key((row.group_title, row.job_title) for row in actual)
    assert {job: set(m) for job, m in members.items()} == {
        j: {j, *v} for j, v in jobs.items()
    }
    for row in actual:
        n_variants = len(jobs[row.group_title])
        assert row[-4:] == (n_variants + 1, n_variants + 10, 94.0, n_variants + 10)


def test_best_paid_jobs_aggregates_synonyms_and_excludes_small_groups(spark):
    rows = [("ML Engineer", "200")] * 2 + [("Machine Learning Engineer (Ads)", "50")]
    rows += [("Data Analyst", "100")] * 3 + [
        ("One-off Chief", "300"),
        *[("Unpaid", None)] * 3,
    ]
    rows += [("Once Paid", "250"), *[("Once Paid", None)] * 19]
    df = create_input_df(
        spark,
        "salary_rows",
        [{"job_title": t, "salary_in_usd": usd} for t, usd in rows],
    )
    top_jobs_df = best_paid_jobs(synonym_groups(df), min_rows=3)
    assert_same_rows(
        top_jobs_df, [(1, "ml engineer", 141, 3, 2), (2, "data analyst", 94, 3, 1)]
    )


def test_synonym_groups_preserve_all_titles(spark, sample_dir):
    groups = titles.title_synonym_groups(spark, sample_dir).collect()
    counts_df = title_counts(read_input(spark, sample_dir, "salary_rows"))
    assert_same_rows([(row.job_title, row.n_rows) for row in groups], counts_df)
    assert len({row.group_title for row in groups}) < 0.5 * len(groups)

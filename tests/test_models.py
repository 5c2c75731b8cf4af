import json
import random
from collections import Counter
from datetime import date, timedelta
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import expr

from jobloom.models import queries
from jobloom.models.adoption import SkillRecommender
from jobloom.models.forecast import hiring_forecast
from jobloom.models.profiles import SkillProfiles
from jobloom.models.queries import (
    FORECAST_SPLIT_DATE,
    PAY_AND_SKILLS_SPLIT_DATE,
    ROLES_SPLIT_DATE,
)
from jobloom.models.ridge import fit_ridge
from jobloom.models.salary import PAY_ATTRIBUTES
from jobloom.plans import model_jobs
from jobloom.schemas import ARCHIVE_POSTINGS, SCRAPED_CARDS
from jobloom.sources.tables import read_table, create_local_df
from tests.brute_force import group_by, get_skill_sets
from tests.odd_tables import read_rows
from tests.support import (
    assert_same_rows,
    records,
    make_df,
    low_size_thresholds,
    values,
)


def archive(spark, data_dir):
    return read_table(spark, data_dir, "archive_postings"), read_table(
        spark, data_dir, "archive_skills"
    )


def split_postings(data_dir, split_date):
    splits = group_by(
        read_rows(data_dir, "archive_postings"),
        lambda row: row["date_posted"] < split_date,
    )
    return splits[True], splits[False]


def rank_by_frequency(items):
    counts = Counter(items)
    return sorted(counts, key=lambda item: (-counts[item], item))


def fit_dense_ridge(feature_sets, labels):
    """Fit ridge regression by SVD of the dense centred design matrix; return weights by feature and the intercept."""
    features = list(
        {feature for feature_set in feature_sets for feature in feature_set}
    )
    design = np.array(
        [
            [feature in feature_set for feature in features]
            for feature_set in feature_sets
        ],
        float,
    )
    u, s, vt = np.linalg.svd(design - design.mean(axis=0), full_matrices=False)
    weights = vt.T @ (s / (s**2 + 1) * (u.T @ labels))
    return dict(zip(features, weights)), np.mean(labels) - design.mean(axis=0) @ weights


def test_ridge_handles_constant_and_collinear_features(spark, any_limits):
    rows = [
        ([1, 2, 3], 4.0),
        ([1], 1.0),
        ([1, 2, 3, -4], 2.5),
        ([1, -4], 0.0),
        ([1], 2.0),
    ]
    fit = fit_ridge(
        create_local_df(spark, rows, "features array<bigint>, label double")
    )
    weights, intercept = fit_dense_ridge(*zip(*rows))
    assert dict(values(fit.weights)) == pytest.approx(
        weights, abs=1e-9
    ) and fit.intercept == pytest.approx(intercept)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_adjusted_premiums_match_dense_ridge(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    skills = get_skill_sets(read_rows(data_dir, "archive_skills"))
    salaried = [
        row for row in read_rows(data_dir, "archive_postings") if row["salary_midpoint"]
    ]
    counts = Counter(
        skill for row in salaried for skill in skills.get(row["job_id"], ())
    )
    common = {skill for skill, count in counts.items() if count >= 15}
    features = [
        {(name, row[name]) for name in PAY_ATTRIBUTES}
        | skills.get(row["job_id"], set()) & common
        for row in salaried
    ]
    weights, _ = fit_dense_ridge(
        features, np.log([row["salary_midpoint"] for row in salaried])
    )
    expected = [
        (skill, counts[skill], float(np.exp(weights[skill]))) for skill in common
    ]
    assert_same_rows(values(queries.adjusted_skill_premium(spark, data_dir)), expected)


def test_salary_model_beats_role_median_baseline(spark, medium_dir, tmp_path):
    run = model_jobs.run_salary_model(
        *archive(spark, medium_dir), PAY_AND_SKILLS_SPLIT_DATE, str(tmp_path)
    )
    train_rows, test_rows = split_postings(medium_dir, PAY_AND_SKILLS_SPLIT_DATE)
    predicted = dict(values(run.predictions, "job_id", "predicted_salary"))
    assert set(predicted) == {row["job_id"] for row in test_rows}
    assert all(30_000 <= salary <= 600_000 for salary in predicted.values())

    train_set, test_set = (
        [row for row in rows if row["salary_midpoint"]]
        for rows in (train_rows, test_rows)
    )
    by_role = group_by(train_set, lambda row: row["role_category"])
    baseline_preds = [
        median(
            sample["salary_midpoint"]
            for sample in by_role[row["role_category"]] or train_set
        )
        for row in test_set
    ]
    baseline = fmean(
        abs(pred - row["salary_midpoint"])
        for pred, row in zip(baseline_preds, test_set)
    )
    error = fmean(
        abs(predicted[row["job_id"]] - row["salary_midpoint"]) for row in test_set
    )
    assert error <= 0.6 * baseline
    metrics = json.loads((tmp_path / model_jobs.QUALITY_FILE).read_text())
    assert metrics == pytest.approx(
        {
            "judged_postings": len(test_set),
            "model_error": error,
            "baseline_error": baseline,
        }
    )


def test_holdout_salaries_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    def predict(postings, skills):
        run = model_jobs.run_salary_model(
            postings, skills, PAY_AND_SKILLS_SPLIT_DATE, str(tmp_path)
        )
        return values(run.predictions, "job_id", "predicted_salary")

    postings, skills = archive(spark, odd_dir)
    masked_df = postings.withColumn(
        "salary_midpoint", expr("if(date_posted < '2024-12-22', salary_midpoint, null)")
    )
    assert_same_rows(
        predict(postings, skills),
        predict(
            masked_df.drop("salary_min", "salary_max"), skills.drop("salary_midpoint")
        ),
    )


def test_role_classifier_is_as_accurate_as_title_lookup_baseline(
    spark, medium_dir, tmp_path
):
    titles = [
        "",
        "SENIOR DATAENGINEER",
        "senior dataengineer",
        "senior dataengineer",
        "数",
    ]
    cards = make_df(spark, SCRAPED_CARDS, [{"title": title} for title in titles])
    run = model_jobs.run_role_classifier(
        archive(spark, medium_dir)[0], cards, ROLES_SPLIT_DATE, str(tmp_path)
    )
    train_rows, test_rows = split_postings(medium_dir, ROLES_SPLIT_DATE)
    predictions = {row["title"]: row for row in records(run.predictions)}
    roles = rank_by_frequency(row["role_category"] for row in train_rows)
    assert set(predictions) == set(titles) | {row["title"] for row in test_rows}
    assert all(
        row["predicted_role"] in roles and 0 <= row["confidence"] <= 1
        for row in predictions.values()
    )
    assert [
        (predictions[title]["cards"], predictions[title]["predicted_role"])
        for title in titles[1:3]
    ] == [
        (1, "Data Engineering"),
        (2, "Data Engineering"),
    ]

    by_title = group_by(train_rows, lambda row: row["title"])
    baseline_preds = [
        (
            rank_by_frequency(
                sample["role_category"] for sample in by_title[row["title"]]
            )
            or roles
        )[0]
        for row in test_rows
    ]
    baseline = fmean(
        role == row["role_category"] for role, row in zip(baseline_preds, test_rows)
    )
    accuracy = fmean(
        predictions[row["title"]]["predicted_role"] == row["role_category"]
        for row in test_rows
    )
    assert (
        run.quality["accuracy"] == pytest.approx(accuracy)
        and accuracy >= baseline - 0.02
    )


@pytest.mark.parametrize("size", ["small_dir", "medium_dir", "large_dir"])
def test_profile_clusters_are_compact_with_exact_centroid_distances(
    spark, request, size
):
    data_dir = request.getfixturevalue(size)
    rows = read_rows(data_dir, "archive_skills")
    skills = get_skill_sets(rows)
    counts = Counter(row["skill"] for row in rows)
    common = [skill for skill, count in counts.items() if count >= 15]
    profiles = SkillProfiles(archive(spark, data_dir)[1])
    jobs, skill_counts, clusters, distances = map(
        np.array, zip(*values(profiles.assignments()))
    )
    assert set(jobs) == {
        job for job, job_skills in skills.items() if job_skills & set(common)
    } and set(clusters) == set(range(8))

    vectors = np.array(
        [[skill in skills[job] for skill in common] for job in jobs], float
    )
    centroid_dists = np.stack(
        [
            ((vectors - vectors[clusters == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(8)
        ],
        axis=1,
    )
    assert (skill_counts == vectors.sum(axis=1)).all()
    assert distances == pytest.approx(centroid_dists[np.arange(len(jobs)), clusters])
    assert (centroid_dists.argmin(axis=1) == clusters).mean() >= 0.95
    assert distances.sum() <= 0.92 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    assert dict(values(profiles.summary(), "cluster", "jobs")) == Counter(clusters)


def test_profiles_count_skills_separately_when_feature_indices_collide(spark):
    skills = create_local_df(
        spark,
        [("a", "Go"), ("a", "SQL"), ("b", "R"), ("b", "SQL")],
        "job_id string, skill string",
    )
    profiles = SkillProfiles(skills, k=2, min_jobs=1, dimensions=1)
    assert values(profiles.assignments()) == [("a", 2, 0, 0.5), ("b", 2, 0, 0.5)]


def test_recommendations_beat_popularity_baseline(spark, large_dir, tmp_path):
    skills = get_skill_sets(read_rows(large_dir, "archive_skills"))
    train_pairs, test_pairs = (
        {
            (row["company"], skill)
            for row in rows
            for skill in skills.get(row["job_id"], ())
        }
        for rows in split_postings(large_dir, PAY_AND_SKILLS_SPLIT_DATE)
    )
    run = model_jobs.run_skill_recommendations(
        *archive(spark, large_dir), PAY_AND_SKILLS_SPLIT_DATE, str(tmp_path)
    )
    by_company = group_by(values(run.predictions), lambda row: row[0])
    popular_skills = rank_by_frequency(skill for _, skill in train_pairs)
    assert set(by_company) == {company for company, _ in train_pairs}

    hits = Counter()
    for company, rows in by_company.items():
        _, ranks, recommended, scores = zip(*rows)
        missing_skills = [
            skill for skill in popular_skills if (company, skill) not in train_pairs
        ]
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert len(set(recommended) & set(missing_skills)) == 5
        hits["model_hits"] += sum(
            (company, skill) in test_pairs for skill in recommended
        )
        hits["baseline_hits"] += sum(
            (company, skill) in test_pairs for skill in missing_skills[:5]
        )
    assert run.quality == hits and hits["model_hits"] > hits["baseline_hits"]


def get_recommendations(spark, skills_by_company):
    pairs = [
        (company, skill)
        for company, skills in skills_by_company.items()
        for skill in skills
    ]
    result_df = SkillRecommender(
        create_local_df(spark, pairs, "company string, skill string")
    ).recommend()
    return {
        company: [row[2] for row in rows]
        for company, rows in group_by(values(result_df), lambda row: row[0]).items()
    }


def test_recommends_all_missing_skills_when_few_are_missing(spark):
    recommendations = get_recommendations(
        spark, {"big": "abcde", "mid": "abf", "small": "ag"}
    )
    missing_skills = {"big": "fg", "mid": "cdeg", "small": "bcdef"}
    assert {
        company: "".join(sorted(skills)) for company, skills in recommendations.items()
    } == missing_skills


def test_ranked_candidates_per_company_are_bounded_despite_many_associations(
    spark, monkeypatch
):
    # Synthetic companies in four industries, each with 12 of its industry's 60 skills.
    rng = random.Random(0)
    original = SkillRecommender._best
    candidate_counts = []
    companies = {
        f"firm {n}": [f"trade {n % 4} skill {s}" for s in rng.sample(range(60), 12)]
        for n in range(400)
    }
    monkeypatch.setattr(
        SkillRecommender,
        "_best",
        lambda model, df: candidate_counts.append(df.count()) or original(model, df),
    )
    for company, recommended in get_recommendations(spark, companies).items():
        existing = companies[company]
        assert len(set(recommended) - set(existing)) == 5 and {
            skill[:7] for skill in recommended
        } == {existing[0][:7]}
    assert 5 * 400 <= sum(candidate_counts) <= 10 * 400


def test_scores_match_brute_force_when_model_is_split_into_blocks(spark):
    rng = random.Random(1)
    pairs = [
        (f"firm {n}", f"skill {n % 3}-{s}")
        for n in range(150)
        for s in rng.sample(range(20), n % 9 + 1)
    ]
    model = SkillRecommender(
        create_local_df(spark, pairs, "company string, skill string")
    )
    skills = records(model._skills.rows)
    associations = values(model._leads(), "source", "code", "strength")
    expected = []
    for company, rows in group_by(pairs, lambda row: row[0]).items():
        existing_codes = {
            skill["code"] for skill in skills if (company, skill["skill"]) in rows
        }
        scores = {
            skill["code"]: skill["popularity"]
            for skill in skills
            if skill["code"] not in existing_codes
        }
        for source, code, strength in associations:
            if source in existing_codes and code in scores:
                scores[code] += 8 * strength / len(existing_codes)
        expected += [
            (company, rank, score)
            for rank, score in enumerate(sorted(scores.values(), reverse=True)[:5], 1)
        ]
    assert len(associations) > 400
    with low_size_thresholds(spark):
        assert_same_rows(
            values(model.recommend(), "company", "rank", "score"), expected
        )


def test_association_between_rare_skills_outranks_popular_skills(spark):
    companies = {
        f"firm {n}": [f"common {(n + step) % 400}" for step in range(8)]
        for n in range(400)
    }
    companies |= {f"niche {n}": ["Cobol", "Mainframe"] for n in range(3)} | {
        "newcomer": ["Cobol"]
    }
    assert get_recommendations(spark, companies)["newcomer"][0] == "Mainframe"


def test_association_is_learned_from_few_companies_with_many_skills(spark):
    companies = {
        f"firm {n}": [f"common {(n + step) % 400}" for step in range(30)]
        for n in range(400)
    }
    companies |= {
        f"niche {n}": ["Cobol", "Mainframe", *companies[f"firm {100 * n}"][:28]]
        for n in range(3)
    }
    assert (
        get_recommendations(spark, companies | {"newcomer": ["Cobol"]})["newcomer"][0]
        == "Mainframe"
    )


def test_forecast_beats_trailing_mean_baseline(spark, large_dir, tmp_path):
    counts = Counter(
        (row["role_category"], row["date_posted"])
        for row in read_rows(large_dir, "archive_postings")
    )
    run = model_jobs.run_hiring_forecast(
        archive(spark, large_dir)[0], FORECAST_SPLIT_DATE, str(tmp_path)
    )
    predictions = values(
        run.predictions, "role_category", "day", "forecast_postings", "actual_postings"
    )
    roles = sorted({role for role, day in counts if day < FORECAST_SPLIT_DATE})
    assert [row[:2] for row in predictions] == [
        (role, FORECAST_SPLIT_DATE + timedelta(n)) for role in roles for n in range(14)
    ]
    assert all(
        forecast >= 0 and actual == counts[role, day]
        for role, day, forecast, actual in predictions
    )

    means = {
        role: fmean(
            counts[role, FORECAST_SPLIT_DATE - timedelta(n)] for n in range(1, 29)
        )
        for role in roles
    }
    baseline = sum(abs(means[role] - actual) for role, _, _, actual in predictions)
    error = sum(abs(forecast - actual) for _, _, forecast, actual in predictions)
    assert (
        run.quality == pytest.approx({"model_error": error, "baseline_error": baseline})
        and error <= 0.7 * baseline
    )


def test_forecast_handles_very_old_postings_and_ignores_holdout_period(spark):
    role_dates = [("Gone", date(1700, 1, 1))] + [
        ("Steady", FORECAST_SPLIT_DATE + timedelta(weeks=n))
        for n in [*range(-9, 1), 0, 0]
    ]
    postings = make_df(
        spark,
        ARCHIVE_POSTINGS,
        [{"role_category": role, "date_posted": day} for role, day in role_dates],
    )
    predictions = values(
        hiring_forecast(postings, FORECAST_SPLIT_DATE, days=2),
        "role_category",
        "day",
        "forecast_postings",
    )
    assert [row[2] for row in predictions] == pytest.approx([0, 0, 1, 0])

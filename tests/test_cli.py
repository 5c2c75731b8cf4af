import json

import pytest

from jobloom.cli import main
from jobloom.sources.tables import table_path


@pytest.fixture
def jobloom(spark, capsys):
    def run(*args):
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out)

    return run


def test_end_to_end_from_csv_to_filtered_report_and_archive(jobloom, tmp_path):
    # Synthetic input files with different headers.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_text(
        "job_id,title,company,role_category,date_posted,skills\na,T,C,Data,2025-01-01,py\n"
    )
    (tmp_path / "in" / "2.csv").write_text(
        "skills,date_posted,role_category,company,title,job_id\nk8s,2025-03-01,Ops,C,U,b\n"
    )
    assert jobloom("load", tmp_path / "in", tmp_path) == {"raw_rows": 2}
    steps = jobloom(
        "clean",
        tmp_path / "raw_postings.parquet",
        tmp_path,
        "--as-of",
        "2025-03-22T12:00",
    )
    assert steps["remove_invalid"]["rows_after"] == 2

    postings_path = tmp_path / "cleaned_postings"
    skills_path = tmp_path / "posting_skills"
    export_paths = jobloom("export", postings_path, tmp_path, "--skills", skills_path)
    options = "--skills", export_paths["skills"], "--role-category", "Ops"
    insights = jobloom(
        "insights", export_paths["postings"], tmp_path / "ops.json", *options
    )
    assert (
        "Kubernetes" in insights["top_skills"]
        and "Python" not in insights["top_skills"]
    )
    assert jobloom("upsert", postings_path, tmp_path / "archive") == {"inserted": 2}
    assert (
        jobloom("expire", tmp_path / "archive", "--as-of", "2025-08-01")[
            "postings_removed"
        ]
        == 1
    )


def test_run_supports_fallback_date_formats_and_csv_output(jobloom, tmp_path):
    (tmp_path / "raw.csv").write_text(
        "job_id,title,company,role_category,date_posted,skills\na,T,C,R,1.3.2025,py\n"
    )
    options = "--as-of", "2025-03-22", "--csv", "--further-date-formats", "d.M.yyyy"
    assert jobloom("run", tmp_path / "raw.csv", tmp_path, *options)["cleaned_rows"] == 1
    for dataset in ("postings.csv", "skills.csv"):
        assert any(
            "2025-03-01" in part.read_text()
            for part in (tmp_path / "release-1" / dataset).glob("part-*")
        )


def test_deliver_reports_outcome_of_every_input_record(jobloom, tmp_path):
    # Synthetic records: a valid one and its duplicate, one missing the company, and one with an extra field.
    lines = [
        "job_id,title,company,role_category,date_posted,skills",
        *["a,T,C,R,2025-03-01,py"] * 2,
    ]
    (tmp_path / "in" / "march").mkdir(parents=True)
    (tmp_path / "in" / "march" / "1.csv").write_text(
        "\n".join([*lines, "b,U,,R,2025-03-01,py", "c,V,C,R,,py,x"])
    )
    outcomes = jobloom(
        "deliver", tmp_path / "in", tmp_path / "out", "--as-of", "2025-03-22"
    )
    assert outcomes == {"kept": 1, "duplicate": 1, "invalid": 1, "malformed": 1}


@pytest.mark.parametrize("command", ["load", "deliver", "clean", "run", "consolidate"])
def test_rejects_output_path_inside_input_path(jobloom, tmp_path, command):
    with pytest.raises(ValueError, match="lies within the input"):
        jobloom(command, tmp_path, tmp_path / "out")
    assert not any(tmp_path.iterdir())


def test_query_and_collect_write_results(jobloom, small_dir, tmp_path):
    assert jobloom("query", "top_skills_overall", small_dir, tmp_path / "top") == {
        "rows": 25
    }
    assert (
        jobloom("collect", table_path(small_dir, "listing_pages"), tmp_path)["cards"]
        > 0
    )


def test_list_prints_description_for_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("clean_postings: ") for line in lines) and not any(
        line.endswith("None") for line in lines
    )

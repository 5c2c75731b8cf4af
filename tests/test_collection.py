import os
from collections import Counter

import pyarrow as pa
import pytest

from jobloom.collection import drops, markup, queries
from jobloom.collection.markup import find_cards
from jobloom.collection.pages import crawl_health
from jobloom.plans import collection_jobs
from jobloom.schemas import LISTING_PAGES, RAW_COLUMNS, REQUIRED_COLUMNS, SCRAPED_CARDS
from jobloom.session import ARROW_BATCH_BYTES_KEY
from jobloom.sources.csv_datasets import read_csv
from jobloom.sources.postings import SEQS_PER_FILE
from tests import brute_force
from tests.odd_tables import read_rows
from tests.support import assert_same_rows, settings, make_df, values

# All HTML and CSV text in this file is synthetic, and any malformed input is intentional.
CARD_HTML = '<div class="jobCard"><h2 class="title">Engineer</h2></div>'
UNTITLED_CARD_HTML = '<div class="jobCard">advert</div>'


def read_distinct_pages(data_dir):
    return list(
        {
            page["page_id"]: page for page in read_rows(data_dir, "listing_pages")
        }.values()
    )


def expected_card_rows(page):
    return [
        (page["page_id"], card_no, *card, page["source"], page["fetched_at"])
        for card_no, card in enumerate(brute_force.parse_page_cards(page["html"]), 1)
        if card[0] is not None
    ]


@pytest.mark.parametrize(
    "inside, expected",
    [
        ('<a class="title">Data <b>Engineer</b></a>', [{"title": "DataEngineer"}]),
        (
            '<div class="companyLocation">Oakby</div>',
            [{"company": "Oakby", "location": "Oakby"}],
        ),
        ('<h2 class="title">R&amp;D <!-- <b>cut', [{"title": "R&D"}]),
        (
            '<h2 class="title">A<script>if (a<b) "</h2>"</script>B<span class="sal',
            [{"title": "AB"}],
        ),
        ('<p><h2 class="title">A</p>B', [{"title": "A"}]),
        (
            '<div class="jobCard_body"><a class=title></a></div><span class="salary">1',
            [{"title": "", "salary_raw": "1"}, {"title": ""}],
        ),
    ],
)
def test_find_cards_handles_malformed_html(inside, expected):
    assert find_cards(f'<div class="jobCard">{inside}') == expected


def test_card_parser_bounds_batch_size_and_dedup_state():
    page_ids = [0, 0, *range(1, 60_000), 0]
    batch = pa.record_batch({"page_id": page_ids, "html": [CARD_HTML] * len(page_ids)})
    output_batches = list(markup.replace_html_with_cards(iter([batch]), ["title"]))
    assert max(map(len, output_batches)) <= 128
    assert pa.Table.from_batches(output_batches).to_pydict() == {
        "page_id": page_ids[1:],
        "cards": [[{"title": "Engineer"}]] * 60_001,
    }


def test_extracted_cards_match_reference_parser(spark, data_dir):
    cards_df = queries.extract_job_cards(spark, data_dir)
    expected = [
        row
        for page in read_distinct_pages(data_dir)
        for row in expected_card_rows(page)
    ]
    assert_same_rows(values(cards_df.drop("job_id")), expected)
    assert len(set(values(cards_df, "job_id"))) == len(expected)


def test_collects_cards_only_from_pages_before_crawl_stops(spark, data_dir):
    pages = brute_force.collect_crawl_pages(read_rows(data_dir, "listing_pages"))
    expected = [
        (page["crawl_id"], *row) for page in pages for row in expected_card_rows(page)
    ]
    assert_same_rows(
        values(queries.collect_job_cards(spark, data_dir).drop("job_id")), expected
    )


@pytest.mark.parametrize("last_status, titles", [(200, [("Engineer",)]), (403, None)])
def test_writes_cards_dataset_only_when_non_empty(spark, tmp_path, last_status, titles):
    responses = [
        (200, UNTITLED_CARD_HTML),
        (504, CARD_HTML),
        (last_status, "no results"),
        (200, CARD_HTML),
    ]
    pages = [
        {
            "page_id": i,
            "crawl_id": 1,
            "page_no": 2 * i,
            "http_status": status,
            "html": html,
        }
        for i, (status, html) in enumerate(responses)
    ]
    collection_jobs.collect_cards(make_df(spark, LISTING_PAGES, pages), str(tmp_path))
    if titles is None:
        assert not os.listdir(tmp_path)
    else:
        cards_df = read_csv(
            spark, str(tmp_path / collection_jobs.CARDS_DATASET), SCRAPED_CARDS
        )
        assert (
            cards_df.columns == list(SCRAPED_CARDS)
            and values(cards_df, "title") == titles
        )


def test_crawl_health_classifies_every_page(spark, data_dir):
    expected = []
    pages_by_source_date = brute_force.group_by(
        read_distinct_pages(data_dir),
        lambda page: (page["source"], page["fetched_at"].date()),
    )
    for key, pages in pages_by_source_date.items():
        unblocked_pages = [page for page in pages if page["http_status"] != 403]
        num_failed = sum(page["html"] is None for page in unblocked_pages)
        num_with_cards = sum(bool(expected_card_rows(page)) for page in unblocked_pages)
        has_salary_counts = Counter(
            row[5] is not None
            for page in unblocked_pages
            for row in expected_card_rows(page)
        )
        page_counts = (
            len(pages) - len(unblocked_pages),
            num_failed,
            len(unblocked_pages) - num_failed - num_with_cards,
            num_with_cards,
        )
        num_crawls = len({page["crawl_id"] for page in pages})
        expected.append(
            (
                *key,
                num_crawls,
                len(pages),
                *page_counts,
                has_salary_counts.total(),
                has_salary_counts[True],
            )
        )
    assert_same_rows(values(queries.crawl_health(spark, data_dir)), expected)


def test_limits_arrow_batch_size_for_page_parsing(spark, monkeypatch):
    def parse_with_size_check(batches, fields):
        for batch in batches:
            if batch.nbytes > 10 << 20:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            yield from original_replace_html([batch], fields)

    original_replace_html = markup.replace_html_with_cards
    monkeypatch.setattr(
        "jobloom.collection.pages.replace_html_with_cards", parse_with_size_check
    )
    template_df = make_df(
        spark, LISTING_PAGES, [{"crawl_id": 1, "html": CARD_HTML + " " * 50_000}]
    ).drop("page_id")
    pages_df = template_df.selectExpr("*", "explode(sequence(1L, 600L)) AS page_id")
    with settings(spark, {ARROW_BATCH_BYTES_KEY: "1"}):
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
        assert values(crawl_health(pages_df), "pages", "cards") == [(600, 600)]


def test_read_raw_postings_matches_stdlib_csv_parser(spark, data_dir):
    expected = brute_force.load_csv_records(read_rows(data_dir, "csv_drops"))
    assert_same_rows(values(queries.read_raw_postings(spark, data_dir)), expected)


def test_csv_schema_checks_match_brute_force(spark, data_dir):
    expected = []
    csv_files = read_rows(data_dir, "csv_drops")
    for csv_file in csv_files:
        header, records = brute_force.parse_csv_records(csv_file["body"])
        num_malformed = sum(
            record is None or len(record) > len(header) for record in records
        )
        num_short = sum(
            record is not None and len(record) < len(header) for record in records
        )
        status = (
            "empty"
            if not records
            else "ok" if set(REQUIRED_COLUMNS) <= set(header) else "not_cleanable"
        )
        first_file_id = min(
            other["file_id"] for other in csv_files if other["body"] == csv_file["body"]
        )
        schema_drift = sorted(set(RAW_COLUMNS) - set(header)), sorted(
            set(header) - set(RAW_COLUMNS)
        )
        duplicate_of = first_file_id if first_file_id != csv_file["file_id"] else None
        expected.append(
            (
                csv_file["file_id"],
                *schema_drift,
                len(records),
                num_malformed,
                num_short,
                status,
                duplicate_of,
            )
        )
    assert_same_rows(values(queries.check_csv_schemas(spark, data_dir)), expected)


def test_loads_landing_folder_and_quarantines_malformed_records(spark, tmp_path):
    long_text = 'a "long" text, ' * 20_000
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_text('title,job_id\nA,a\nB,b,surplus\n"C')
    (tmp_path / "in" / "2.csv").write_text(
        'job_id,title\nd,"' + long_text.replace('"', '""') + '"\n'
    )
    raw_df = collection_jobs.write_delivery(
        drops.read_landing_folder(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    assert values(raw_df, "seq", "job_id", "title") == [
        (1, "a", "A"),
        (SEQS_PER_FILE + 1, "d", long_text),
    ]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / collection_jobs.QUARANTINE_TABLE)
    )
    assert values(quarantine_df) == [
        (1, 2, "surplus_fields", "B,b,surplus"),
        (1, 3, "unclosed_quote", '"C'),
    ]


def test_raw_postings_csv_round_trip(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "raw_postings"):
        row["scraped_at"] = row["scraped_at"] and row["scraped_at"].replace(
            microsecond=0
        )
        expected.append([None if value == "" else value for value in row.values()])
    assert_same_rows(values(queries.write_raw_postings(spark, data_dir)), expected)

"""Brute-force Python reference implementations of jobs that SQL cannot express, independent of the library's logic."""

import csv
import math
import re
from collections import Counter, defaultdict
from datetime import datetime
from html.parser import HTMLParser
from itertools import combinations

from jobloom.rules import MISSING_VALUE_TOKENS
from jobloom.schemas import RAW_COLUMNS


def clean_text(text):
    return None if text is None or text.strip() in ("", "nan", "None") else text.strip()


def words(text):
    return "".join(
        char if char.isalpha() or char.isdecimal() else " " for char in text.lower()
    ).split()


def jaccard(left, right):
    return len(left & right) / len(left | right)


def within_one_edit(left, right):
    if len(left) > len(right):
        left, right = right, left
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) <= 1
    return len(right) == len(left) + 1 and any(
        right[:i] + right[i + 1 :] == left for i in range(len(right))
    )


def connected_components(nodes, edges):
    """Map each node to its connected component, a set object shared by all of its members."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def cluster_postings(rows):
    """Map each ``seq`` to its cluster, given ``(seq, job_id, *listing_fields)`` tuples."""
    groups = group_by(rows, lambda row: row[1:2]) | group_by(rows, lambda row: row[2:])
    edges = [
        (group[0][0], row[0])
        for key, group in groups.items()
        if None not in key
        for row in group
    ]
    return connected_components([row[0] for row in rows], edges)


def cluster_names(names):
    def normalize_name(name):
        tokens = words(name)
        return "".join(
            tokens[:-1]
            if len(tokens) > 1 and tokens[-1] in ("inc", "llc", "ltd")
            else tokens
        )

    def is_match(left, right):
        return (
            left == right != ""
            or min(len(left), len(right)) >= 8
            and within_one_edit(left, right)
        )

    normalized = {name: normalize_name(name) for name in names}
    return connected_components(
        names,
        [
            (a, b)
            for a, b in combinations(names, 2)
            if is_match(normalized[a], normalized[b])
        ],
    )


def get_skill_sets(skill_rows):
    return {
        job_id: {row["skill"] for row in rows}
        for job_id, rows in group_by(skill_rows, lambda row: row["job_id"]).items()
    }


def count_skill_pairs(skill_rows, min_count):
    counts = Counter(
        pair
        for skills in get_skill_sets(skill_rows).values()
        for pair in combinations(sorted(skills), 2)
    )
    return {pair: count for pair, count in counts.items() if count >= min_count}


def deduplicate_keep_first(postings):
    for key_columns in (["job_id"], ["title", "company", "location", "date_posted"]):
        groups = group_by(
            postings, lambda row: tuple(row[name] for name in key_columns)
        )
        postings = [min(rows, key=lambda row: row["seq"]) for rows in groups.values()]
    return postings


class _Element:
    def __init__(self, tag, classes):
        self.tag = tag
        self.classes = classes
        self.children = []

    def find_all(self, tags, class_substrings):
        for child in self.children:
            if isinstance(child, _Element):
                if child.tag in tags and any(
                    substring in child.classes for substring in class_substrings
                ):
                    yield child
                yield from child.find_all(tags, class_substrings)

    def text(self, glue):
        parts = (
            child.text(glue) if isinstance(child, _Element) else child.strip()
            for child in self.children
        )
        return glue.join(filter(None, parts))

    def field(self, tags, class_substrings, default=None, glue=""):
        element = next(self.find_all(tags, class_substrings), None)
        return default if element is None else element.text(glue)


class _TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.path = [_Element("", "")]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = _Element(tag, dict(attrs).get("class") or "")
        self.path[-1].children.append(element)
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        open_tags = [element.tag for element in self.path]
        if tag in open_tags:
            del self.path[len(open_tags) - 1 - open_tags[::-1].index(tag) :]
        self.handle_comment("")

    def handle_comment(self, data):
        self.path[-1].children.append(_Element("", ""))

    handle_decl = handle_comment

    def handle_data(self, data):
        children = self.path[-1].children
        if self.path[-1].tag not in ("script", "style"):
            children.append(
                (children.pop() if children and isinstance(children[-1], str) else "")
                + data
            )


def parse_page_cards(html, *extra_text_classes):
    """Extract each card's title, company, location, salary and any extra text fields from a full element tree."""
    return [
        (
            card.field(["h2", "a"], ["jobTitle", "title"]),
            card.field(["span", "div"], ["company"], "Unknown"),
            card.field(["span", "div"], ["companyLocation", "location"], "Unknown"),
            card.field(["span", "div"], ["salary", "compensation"]),
            *(
                card.field(["span", "div"], [class_name], glue=" ")
                for class_name in extra_text_classes
            ),
        )
        for card in _TreeBuilder(html or "")
        .path[0]
        .find_all(["div"], ["job_seen_beacon", "jobCard"])
    ]


def collect_crawl_pages(pages):
    """Yield each crawl's distinct pages before its first page with no cards, or nothing if it hits HTTP 403 first."""
    for crawl_pages in group_by(
        {page["page_id"]: page for page in pages}.values(),
        lambda page: page["crawl_id"],
    ).values():
        valid_pages = []
        for page in sorted(
            crawl_pages, key=lambda page: (page["page_no"], page["page_id"])
        ):
            if page["http_status"] == 403:
                valid_pages = []
            if page["http_status"] == 403 or not parse_page_cards(page["html"]):
                break
            valid_pages.append(page)
        yield from valid_pages


def parse_csv_records(body):
    """Parse CSV text into its header and records. A record with an unclosed quote is returned as None."""
    eof_sentinel, cr_placeholder = "\0end", "\0return"
    text = re.sub(
        "\r(?!\n)", cr_placeholder, body.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    )
    reader = csv.reader(f"{line}\n" for line in f"{text}\n{eof_sentinel}".split("\n"))
    *records, last_record = [
        [field.replace(cr_placeholder, "\r") for field in record]
        for record in reader
        if record
    ]
    if last_record != [eof_sentinel]:
        records.append(
            None
            if records
            else [field.removesuffix(f"\n{eof_sentinel}\n") for field in last_record]
        )
    return (records[0], records[1:]) if records else ([], [])


def load_csv_records(csv_files):
    rows = []
    for csv_file in csv_files:
        header, records = parse_csv_records(csv_file["body"])
        for record_no, record in enumerate(records, 1):
            if record is not None and len(record) <= len(header):
                fields = {
                    name: field
                    for index, (name, field) in enumerate(zip(header, record))
                    if header.index(name) == index
                }
                rows.append(
                    (
                        csv_file["file_id"],
                        record_no,
                        *[
                            _cast_field(fields.get(name), data_type)
                            for name, data_type in RAW_COLUMNS.items()
                        ],
                    )
                )
    return rows


def _cast_field(field, data_type):
    if field is None or field in MISSING_VALUE_TOKENS:
        return None
    if data_type == "string":
        return field
    if data_type == "boolean":
        return {"true": True, "false": False}.get(field.strip().lower())
    try:
        if data_type == "timestamp_ntz":
            return datetime.strptime(field.strip(), "%Y-%m-%dT%H:%M:%S")
        number = float(field)
    except ValueError:
        return None
    if data_type == "int":
        return int(number) if number.is_integer() and abs(number) < 2**31 else None
    return number if math.isfinite(number) else None

"""Test the URL filter's range join against brute-force rule matching. All URLs are synthetic."""

import random
from itertools import product

import duckdb
import pyarrow as pa

from settlewatch.llm.queries import URL_VERDICTS_SQL, url_verdicts
from settlewatch.llm.url_filter import enclosing_prefixes, with_url_verdicts
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import read_rows, table, write_corpus

URL_CASES = {
    None: ("", "", None, "allow"),
    "example.net/x": ("", "", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?x=/": ("a.net", "", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "HTTP://É.Example.NET/en/a#b": (
        "É.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/\n": ("example.net", "/EN/\n", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "?://x.example.com/de/?u=http://a.org/fr/": (
        "x.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
}


def test_url_verdicts_match_expected_values_and_reference_sql(
    spark, data_dir, tmp_path
):
    edge_case_pages = [
        {"page_id": -index, "url": url} for index, url in enumerate(URL_CASES, 1)
    ]
    result = url_verdicts(
        spark,
        write_corpus(
            tmp_path,
            pages=[*edge_case_pages, *edge_case_pages, *read_rows(data_dir, "pages")],
        ),
    ).toArrow()
    by_id = {
        page_id: tuple(values)
        for page_id, *values in map(dict.values, result.to_pylist())
    }
    assert {
        page["url"]: by_id[page["page_id"]] for page in edge_case_pages
    } == URL_CASES
    with duckdb.connect() as connection:
        connection.read_parquet(str(tmp_path / "pages.parquet")).create_view("pages")
        assert_same_rows(result, connection.sql(URL_VERDICTS_SQL).to_arrow_table())


def test_prefix_stack_carries_across_range_partitions(uncoalesced):
    keys = [
        "".join(letters)
        for size in range(6)
        for letters in product("aé🙂", repeat=size)
    ]
    points = [*keys, *["aé"] * 300]
    prefixes = ["", *random.Random(0).sample(keys[1:121], 60)]
    result = enclosing_prefixes(
        uncoalesced.createDataFrame(
            pa.table({"key": points, "point": range(len(points))})
        ),
        uncoalesced.createDataFrame(pa.table({"key": prefixes, "interval": prefixes})),
    )
    expected = [
        (point_id, prefix)
        for point_id, key in enumerate(points)
        for prefix in prefixes
        if key.startswith(prefix)
    ]
    assert sorted(result.collect()) == sorted(expected)


def test_longest_matching_rule_takes_precedence(uncoalesced):
    rng = random.Random(1)
    hosts = [
        ".".join(labels)
        for size in (1, 2, 3)
        for labels in product(["a", "aa", "a-"], repeat=size)
    ]
    paths = ["", "/", "/x", "/x/", "/x/y", "/xy", "/x/y/z/"]
    rules = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"]))
        for _ in range(70)
    ]
    unnormalised_rules = [
        (host.upper(), path or None, verdict) for host, path, verdict in rules
    ]
    rule_rows = [*unnormalised_rules, (None, "/", "block"), ("a", "/x/y/z/", None)]
    result = with_url_verdicts(
        table(
            uncoalesced,
            [{"url": f"s://{host}{path}"} for host in [*hosts, "b"] for path in paths],
            "pages",
        ),
        uncoalesced.createDataFrame(
            pa.table([*map(list, zip(*rule_rows))], ["host", "path", "verdict"])
        ),
        default="review",
    )
    for row in collect_rows(result):
        matching_rules = [
            (len(host + path), len(host), host + path, verdict)
            for host, path, verdict in rules
            if f".{row['host']}".endswith(f".{host}") and row["path"].startswith(path)
        ]
        assert (row["rule"], row["verdict"]) == max(
            matching_rules, default=(None, "review")
        )[-2:]

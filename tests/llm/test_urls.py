"""Test URL classification against a brute-force check of every rule."""

import random
import re

import pytest

from tests.compare import assert_rows
from tests.llm.corpus import ascii_lower, read_sample_rows, with_conflicting_columns
from tillroll.llm import queries
from tillroll.llm.urls import classify_urls

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def brute_force_verdicts(pages, rules):
    for page_id, url in pages:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, path = host_and_path.partition("/")
        host, path = ascii_lower(host), slash + path
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        yield page_id, host, path, rule, verdict


def get_verdicts(frame, pages, rules, **options):
    pages_df = with_conflicting_columns(
        frame(PAGES_SCHEMA, pages), "HOST", "rule", "claim"
    )
    result_df = classify_urls(pages_df, frame(RULES_SCHEMA, rules), **options)
    return result_df.where("claim = 'claim'").select(
        "page_id", "host", "path", "rule", "verdict"
    )


def test_classifies_sample_data_without_python_udfs(spark, sample_dir, capsys):
    result_df = queries.url_verdicts(spark, sample_dir)
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url")
    assert_rows(result_df, brute_force_verdicts(pages, queries.URL_RULES))
    result_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian|html", capsys.readouterr().out
    )


def test_classifies_edge_case_urls(frame):
    # The URLs are synthetic.
    urls = [None, "", "example.com/en/", "://", "x://com", "x://com/", "x://telecom/"]
    urls += [
        "HTTP://WWW.Example.COM/en/a",
        "x://www.example.com/EN/",
        "x://awww.example.com/en/",
    ]
    urls += [
        "x://example.com/en",
        "x://example.com?/en/",
        "x://a.net#/es/",
        "x://a.net:80/es/",
    ]
    urls += ["x://É.net/fr/\n?b://c.com/", "?u=x://.net/es/", "x://a.com./"]
    urls += ["x://" + "a." * 9000 + "net" + "/es" * 9000]
    pages = [*enumerate(urls), (5, urls[5]), (None, urls[8])]
    assert_rows(
        get_verdicts(frame, pages, queries.URL_RULES),
        brute_force_verdicts(pages, queries.URL_RULES),
    )


def test_handles_rule_hash_prefix_collisions(spread_frame):
    rng = random.Random(11)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("ab/", k=4)))[: rng.randrange(6)]

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(200)
    ]
    pages = [
        (page_id, "x://" + "".join(generate_host_and_path())) for page_id in range(400)
    ]
    result_df = get_verdicts(
        spread_frame, pages, [*rules, (None, "/", "block")], prefix_bytes=1
    )
    assert_rows(result_df, brute_force_verdicts(pages, rules))


@pytest.mark.parametrize(
    "pages, rules", [([], queries.URL_RULES), ([(1, "x://a.com/")], [])]
)
def test_handles_empty_input(frame, pages, rules):
    assert_rows(get_verdicts(frame, pages, rules), brute_force_verdicts(pages, rules))

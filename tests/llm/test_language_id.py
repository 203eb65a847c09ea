"""Tests for language identification. All pages and hosts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import crc32, substring

from epilake.llm import queries
from epilake.llm.language_id import identify_languages, train_text_model
from tests.llm.support import documents, table
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id long, url string, html string"
ENGLISH = "the weather of this week was rather wet and the children stayed at home " * 5
GERMAN = (
    "das wetter dieser woche war ziemlich nass und die kinder blieben zu hause " * 5
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH, None, "en"),
        (2, GERMAN, None, "DE"),
        (3, None, None, "fr"),
        (4, "x"),
    ]
    return train_text_model(documents(spark, rows))


def identify_pages(spark, model, pages: list[tuple]) -> dict:
    predictions = identify_languages(table(spark, pages, PAGES_SCHEMA), model).collect()
    assert len(predictions) == len(pages)
    return {row.page_id: row for row in predictions}


def test_identifies_held_out_documents_from_text_alone(spark, larger_dir):
    docs = queries.read_table(spark, larger_dir, "documents")
    is_held_out = crc32(substring("text", 1, 40)) % 4 == 0
    pages = docs.filter(is_held_out).selectExpr(
        "doc_id page_id", "'' url", "text html", "lang"
    )
    predictions = identify_languages(pages, train_text_model(docs.filter(~is_held_out)))
    metrics = (
        predictions.join(pages, "page_id")
        .selectExpr("avg(int(language = lang))", "count(*)")
        .first()
    )
    assert metrics[0] > 0.97 and metrics[1] > 200


def test_page_languages_query_matches_declared_languages(spark, sample_dir):
    predictions = queries.page_languages(spark, sample_dir).collect()
    assert len(predictions) == queries.read_table(spark, sample_dir, "pages").count()
    assert (
        np.mean([row.text_language == row.declared_language for row in predictions])
        > 0.95
    )


def test_each_signal_determines_language_when_others_are_absent(spark, model):
    pages = [(100 + n, f"https://news.kreis.test/{n}", GERMAN) for n in range(9)]
    pages += [
        (200 + n, f"https://site{n}.test/", f"<html lang=en>{ENGLISH}")
        for n in range(15)
    ]
    cases = {
        1: ("https://user@NEWS.kreis.test:8080/new", "<p>2021</p>", "de"),
        2: ("shop.kreis.test", None, "de"),
        3: ("https://unseen.test/", "", "en"),
        4: ("https://unseen.example.at/", "", "de"),
        5: ("https://other.test/", "<HTML xml:lang='de-CH'>", "de"),
        6: (
            "https://more.test/",
            '<meta content="de" http-equiv="Content-Language">',
            "de",
        ),
        7: (
            "https://wrong.example.de/",
            f"<html lang=de><script>{GERMAN}</script>{ENGLISH}",
            "en",
        ),
    }
    predictions = identify_pages(
        spark, model, pages + [(n, *case[:2]) for n, case in cases.items()]
    )
    assert {n: predictions[n].language for n in cases} == {
        n: case[2] for n, case in cases.items()
    }


def test_prior_uses_hierarchical_smoothing(spark, model, nothing_is_small):
    pages = (
        [(1, "a.x.test", "")]
        + [(2, "a.x.test", GERMAN)] * 3
        + [(3, "b.x.test", ENGLISH)] * 2
    )
    pages += [(4, "y.test", GERMAN)] * 4 + [(5, "z.invalid", ENGLISH)] * 6
    german_prior = 0.5
    for german_votes, total_votes in [(0, 6), (4, 4), (0, 2), (3, 3)]:
        german_prior = (german_votes + 5 * german_prior) / (total_votes + 5)
    page = identify_pages(spark, model, pages)[1]
    assert (page.language, page.confidence) == ("de", pytest.approx(german_prior))


def test_handles_null_malformed_and_duplicate_pages(spark, model):
    pages = [
        (None, None, None),
        (1, "not an address ://", "<html lang='xx'><nav>never closed " + GERMAN),
        (2, "http://[::1]/", "<" * 50_000 + " 1" * 200_000 + " " + ENGLISH),
        (3, "http://twice.test", GERMAN),
        (3, "http://twice.test", GERMAN),
    ]
    predictions = identify_pages(spark, model, pages)
    assert all(0.5 <= row.confidence <= 1 for row in predictions.values())
    assert (predictions[1].text_language, predictions[1].declared_language) == (
        None,
        "xx",
    )
    assert (
        predictions[None].host,
        predictions[2].language,
        predictions[3].language,
    ) == ("", "en", "de")


def test_handles_ties_empty_input_and_empty_training_set(spark, model):
    blank_page = table(spark, [(1, None, None)], PAGES_SCHEMA)
    assert_rows_equal(
        identify_languages(blank_page, model).select("language", "confidence"),
        [("de", 0.5)],
    )
    assert identify_languages(table(spark, [], PAGES_SCHEMA), model).isEmpty()
    untrained_model = train_text_model(documents(spark, []))
    assert_rows_equal(
        identify_languages(blank_page, untrained_model).select("language"), [("und",)]
    )


def test_training_raises_when_max_languages_is_exceeded(spark):
    docs = documents(spark, [(n, "text", None, f"l{n}") for n in range(4)])
    with pytest.raises(ValueError, match="more than 3"):
        train_text_model(docs, max_languages=3)


def test_decodes_html_entities_before_classifying(spark):
    russian = "это простой текст на русском языке"
    training_rows = [
        (1, russian, None, "ru"),
        (2, "this is a plain text in english", None, "en"),
    ]
    escaped = "".join(f"&#{ord(char)};" for char in russian)
    rows = [
        (1, None, f"<p>{escaped}</p>"),
        (2, None, "<p>&nbsp;&copy;&unknown;&#99999999;</p>"),
    ]
    pages = table(spark, rows, PAGES_SCHEMA)
    predictions = identify_languages(
        pages, train_text_model(documents(spark, training_rows))
    )
    assert dict(predictions.select("page_id", "text_language").collect()) == {
        1: "ru",
        2: None,
    }

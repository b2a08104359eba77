import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from stargauge.errors import SizeLimitError
from stargauge.functions.contractions import expand_contractions
from stargauge.operators.cleaning import TextCleaner, cleaned_text
from stargauge.plans import text
from stargauge.session import default_settings
from stargauge.settings import MAX_LIST_ITEMS
from tests import brute_force, made_up

# Each case is (synthetic review text, expected output, expected output when "not" is kept).
CLEANING_CASES = [
    ("It doesn't work at all!", "work", "not work"),
    ("I can't recommend it", "ca recommend", "ca not recommend"),
    ("Works? It doesn't.", "works", "works"),
    ("DON'T BUY", "buy", "buy"),
    ("don’t buy", "buy", "buy"),
    ("GREAT product, 10/10", "great product", "great product"),
    ("café naïve", "caf na", "caf na"),
    ("Kelvin", "elvin", "elvin"),
    ("  good\t\tvalue\n", "good value", "good value"),
    ("The theme is nothing", "theme nothing", "theme nothing"),
    ("would buy_again", "would buy", "would buy"),
    ("Not for me", "", "not"),
    ("12345 !!!", "", ""),
    (None, "", ""),
]

CONTRACTION_CASES = {
    "I can't, won't and shan't.": "I can not, will not and shall not.",
    "Won’t fit; DON'T BUY\nCAN’T": "Will not fit; DO NOT BUY\nCAN NOT",
    "It's fine, it's been fine, that's gotten old": "It is fine, it has been fine, that has gotten old",
    "I'd call, you'd better go, it's better": "I would call, you had better go, it is better",
    "It's stopped working, it's never worked": "It has stopped working, it has never worked",
    "It's made of tin, it's made a mess, it's red": "It is made of tin, it has made a mess, it is red",
    "I'd bought two, we'd already used it": "I had bought two, we had already used it",
    "I'd need one, he'd never come": "I would need one, he would never come",
    "Ain't bad, AIN'T good": "Is not bad, IS NOT good",
    "I ain't, we ain’t, it ain't; I Cannot": "I am not, we are not, it is not; I Can not",
    "l'eau d'été, geht's": "l'eau d'été, geht's",
    "it's gothic": "it is gothic",
    "I'm sure they're here and we'll see": "I am sure they are here and we will see",
    "Let's say y'all shouldn't've": "Let us say you all should not have",
    "Kim’s O'Neil 'quoted' rock'n'roll dogs' 5 o'clock": "Kim’s O'Neil 'quoted' rock'n'roll dogs' 5 o'clock",
    "'isn't' $1 \\ didn't🙂": "'is not' $1 \\ did not🙂",
    "": "",
    None: None,
}


def make_reviews_df(spark, texts):
    return made_up.table(
        spark,
        "reviews_train",
        [made_up.make_review(k, body) for k, body in enumerate(texts)],
    )


def collect_column(df, column):
    return [row[0] for row in df.orderBy("review_id").select(column).collect()]


def test_cleaning_cases(spark):
    raw_texts, expected, expected_with_not = zip(*CLEANING_CASES)
    df = make_reviews_df(spark, raw_texts)
    assert collect_column(TextCleaner().with_words(df), cleaned_text()) == list(
        expected
    )
    assert collect_column(
        TextCleaner().keeping("not").with_words(df), cleaned_text()
    ) == list(expected_with_not)


def test_cleaning_random_text_matches_reference_and_is_idempotent(spark):
    rng = random.Random(1)
    fragments = [
        "n't ",
        "n't",
        "the",
        "The",
        "not",
        " ",
        "\n",
        "é",
        "ß",
        "İ",
        "🙂",
        "_",
        "7",
        "a",
        "Zq",
        "'",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    expected = [" ".join(brute_force.tokens(body)) for body in texts]
    df = make_reviews_df(spark, texts)
    cleaner = TextCleaner()
    assert collect_column(cleaner.trace(df), "feat_review_body") == expected
    cleaned_df = cleaner.clean(df)
    assert collect_column(cleaned_df, "feat_review_body") == list(
        filter(None, expected)
    )
    recleaned_df = replace(cleaner, text_col="feat_review_body").clean(cleaned_df)
    assert collect_column(recleaned_df, "feat_review_body") == list(
        filter(None, expected)
    )


def test_language_filter_requires_exact_match_unless_disabled(spark):
    tags = ["en", "EN", "en-US", "en ", "de", None]
    reviews = [
        made_up.make_review(k, "good", language=tag) for k, tag in enumerate(tags)
    ]
    df = made_up.table(spark, "reviews_train", reviews)
    assert collect_column(TextCleaner().tokenize(df), "language") == ["en"]
    assert (
        collect_column(TextCleaner(language_col=None).tokenize(df), "language") == tags
    )


def test_long_text_is_not_truncated(spark):
    tokenized_df = TextCleaner().tokenize(
        make_reviews_df(spark, ["the word " * 200_000 + "end"])
    )
    assert tuple(
        tokenized_df.select(F.size("words"), F.element_at("words", -1)).first()
    ) == (200_001, "end")


def test_stop_word_limit_counts_distinct_words(spark):
    df = spark.range(MAX_LIST_ITEMS.default + 1).selectExpr("id", "'en' AS language")
    assert TextCleaner.from_table(
        df.selectExpr("'the' AS word", "language")
    ).stop_words == {"the"}
    distinct_words_df = df.selectExpr("string(id) AS word", "language")
    with pytest.raises(SizeLimitError, match=MAX_LIST_ITEMS.key):
        TextCleaner.from_table(distinct_words_df)
    with default_settings(spark, {MAX_LIST_ITEMS.key: "200000"}):
        assert (
            len(TextCleaner.from_table(distinct_words_df).stop_words)
            == MAX_LIST_ITEMS.default + 1
        )


def test_expands_contractions(spark):
    actual = collect_column(
        make_reviews_df(spark, CONTRACTION_CASES), expand_contractions("review_body")
    )
    assert actual == list(CONTRACTION_CASES.values())


def test_cleaner_can_expand_contractions_first(spark):
    cleaner = TextCleaner(full_contractions=True).keeping("not")
    assert collect_column(
        cleaner.clean(make_reviews_df(spark, ["CAN’T fit, won't."])), "feat_review_body"
    ) == ["not fit not"]


def test_expansion_query_changes_only_texts_with_contractions(
    spark, learnable, learnable_dir
):
    rows = text.expand_contractions(spark, learnable_dir).collect()
    assert len(rows) == len(learnable["reviews_train"])
    for row in rows:
        assert row.expanded_body == (
            row.review_body and row.review_body.replace("isn't", "is not")
        )
        assert row.changed == (row.expanded_body != row.review_body)

"""Shared subqueries for the DuckDB reference SQL. Relations are passed as table names or subqueries."""

ENGLISH_STOP_LIST = "(SELECT coalesce(list(word), []) AS stop_list FROM stop_words WHERE language = 'en')"
IS_RATED = "stars::VARCHAR IN ('1', '2', '3', '4', '5')"

TEST_REVIEWS = "(SELECT * REPLACE (stars::VARCHAR AS stars) FROM reviews_test)"

POOLED_REVIEWS = f"""(
    SELECT 'train' AS model_set, * FROM reviews_train
    UNION ALL BY NAME
    SELECT 'test' AS model_set, * FROM {TEST_REVIEWS})"""

JSON_LINES = """(
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^[ \\t\\r\\n]*[{]')
                   THEN line END AS record
    FROM review_lines)"""

RECORDS = f"""(
    SELECT line_id, file_name, folder, line_no,
           try_cast(record ->> 'review_id' AS BIGINT) AS review_id,
           try_cast(record ->> 'product_id' AS BIGINT) AS product_id,
           try_cast(record ->> 'reviewer_id' AS BIGINT) AS reviewer_id,
           record ->> 'stars' AS stars,
           record ->> 'review_title' AS review_title,
           record ->> 'review_body' AS review_body,
           record ->> 'language' AS language,
           record ->> 'product_category' AS product_category
    FROM {JSON_LINES} WHERE record IS NOT NULL)"""

MESSAGES = "(SELECT DISTINCT * FROM review_feed)"

CURRENT_VERSIONS = """(
    SELECT * FROM review_feed
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY written_at DESC NULLS LAST, message_id DESC) = 1)"""

WRITTEN_DAY = "make_timestamp(epoch_us(written_at))::DATE"
WRITTEN_WEEK = f"date_trunc('week', {WRITTEN_DAY})::DATE"

PRODUCTION_MODEL = "(SELECT * FROM saved_models WHERE model_name = 'production')"


def split_words(text_col: str = "review_body") -> str:
    """Build an expression that splits text into lowercase words, without removing stop words."""
    words_expr = (
        f"regexp_extract_all(replace({text_col}, 'n''t ', ' not '), '[A-Za-z]+')"
    )
    return f"list_transform({words_expr}, lambda w: lower(w))"


def tokenized(relation: str, text_col: str = "review_body", exempt: str = "") -> str:
    """Build a subquery that adds each row's tokens as ``words``, removing stop words except ``exempt``."""
    token_filter = f"lambda w: w = '{exempt}' OR NOT list_contains(stop_list, w)"
    return f"""(
        SELECT * EXCLUDE (stop_list), list_filter({split_words(text_col)}, {token_filter}) AS words
        FROM {relation}, {ENGLISH_STOP_LIST})"""


def kept(relation: str, text_col: str = "review_body", exempt: str = "") -> str:
    """Build a subquery of the English rows that have at least one token."""
    return f"(SELECT * FROM {tokenized(relation, text_col, exempt)} WHERE language = 'en' AND len(words) > 0)"


def examples(relation: str) -> str:
    """Build a subquery of the cleaned rows with a valid rating, each with a unique ``row_no``."""
    return f"(SELECT *, row_number() OVER () AS row_no FROM {kept(relation)} WHERE {IS_RATED})"


def term_hashes(relation: str) -> str:
    """Build a subquery of distinct tokens and their signed MurmurHash3 (x86, 32-bit, seed 42)."""
    modulus = 2**32

    def rotate_left(value: str, bits: int) -> str:
        return f"(({value}) * {2**bits} % {modulus} + ({value}) // {2 ** (32 - bits)})"

    block = " + ".join(
        f"{256**k} * ascii(term[4 * i + {k + 1}])::HUGEINT" for k in range(4)
    )
    mixed_block = f"{rotate_left(f'({block}) * 3432918353 % {modulus}', 15)} * 461845907 % {modulus}"
    updated_hash = f"({rotate_left('xor(h, k)', 13)} * 5 + 3864292196) % {modulus}"
    return f"""(
        SELECT term, (h3 - (h3 // {modulus // 2}) * {modulus})::BIGINT AS hash FROM (
            SELECT term,
                   xor(h0, h0 >> 16) * 2246822507 % {modulus} AS h1,
                   xor(h1, h1 >> 13) * 3266489909 % {modulus} AS h2,
                   xor(h2, h2 >> 16) AS h3
            FROM (
                SELECT term, xor(xor(
                    list_reduce([42::HUGEINT] || blocks[:-2], lambda h, k: {updated_hash}),
                    blocks[-1]), length(term)::HUGEINT) AS h0
                FROM (
                    SELECT term,
                           list_transform(range(length(term) // 4 + 1), lambda i: {mixed_block}) AS blocks
                    FROM (SELECT DISTINCT unnest(words) AS term FROM {relation})))))"""


def token_buckets(relation: str, width: str) -> str:
    """Build a subquery that explodes a named relation into one ``term`` and ``bucket`` row per token."""
    return f"""(
        SELECT * EXCLUDE (hash), ((hash % {width} + {width}) % {width})::INT AS bucket
        FROM (SELECT * EXCLUDE (words), unnest(words) AS term FROM {relation})
        JOIN {term_hashes(relation)} USING (term))"""


def longest(relation: str) -> str:
    """Build a scalar subquery for the maximum token count, which is the automatic feature width."""
    return f"(SELECT max(len(words))::INT FROM {relation})"


def idf(n_docs: str, doc_freq: str) -> str:
    """Build an expression for a bucket's IDF weight, which is 0 below a document frequency of 5."""
    return f"CASE WHEN {doc_freq} >= 5 THEN ln(({n_docs} + 1) / ({doc_freq} + 1)) ELSE 0 END"


def forward_pass(term_freqs: str, models: str) -> str:
    """Build a subquery of raw scores and probabilities from ``(model_name, row_key, bucket, tf)`` rows."""
    return f"""(
        WITH RECURSIVE
        shapes AS (
            SELECT model_name, weights, layer, layers[layer] AS n_in, layers[layer + 1] AS n_out,
                   coalesce(list_sum(list_transform(range(1, layer),
                       lambda k: (layers[k] + 1) * layers[k + 1])), 0)::BIGINT AS start
            FROM (SELECT *, unnest(range(1, len(layers))) AS layer FROM {models})),
        cells AS MATERIALIZED (
            SELECT model_name, layer, n_in, place // n_out AS input, place % n_out AS unit, weight
            FROM (
                SELECT model_name, layer, n_in, n_out, unnest(range((n_in + 1) * n_out)) AS place,
                       unnest(weights[start + 1 : start + (n_in + 1) * n_out]) AS weight
                FROM shapes)),
        matrices AS MATERIALIZED (
            SELECT model_name, layer, list(incoming ORDER BY unit) AS units
            FROM (SELECT model_name, layer, unit, list(weight ORDER BY input) AS incoming
                  FROM cells WHERE layer > 1 GROUP BY ALL)
            GROUP BY ALL),
        bucket_weights AS (
            SELECT model_name, unnest(range(len(idf))) AS bucket, unnest(idf) AS idf FROM {models}),
        first_sums AS (
            SELECT c.model_name, row_key, w.unit, sum(tf * idf * w.weight) + any_value(b.weight) AS total
            FROM {term_freqs} c JOIN bucket_weights USING (model_name, bucket)
            JOIN cells w ON w.model_name = c.model_name AND w.layer = 1 AND w.input = c.bucket
            JOIN (SELECT * FROM cells WHERE layer = 1 AND input = n_in) b
              ON b.model_name = c.model_name AND b.unit = w.unit
            GROUP BY ALL),
        sums(model_name, row_key, layer, raw_scores) AS (
            SELECT model_name, row_key, 1::BIGINT, list(total ORDER BY unit)
            FROM first_sums GROUP BY model_name, row_key
            UNION ALL
            SELECT s.model_name, row_key, m.layer,
                   list_transform(units, lambda incoming: list_dot_product(incoming, inputs))
            FROM (SELECT *, list_transform(raw_scores, lambda x: 1 / (1 + exp(-x))) || [1.0] AS inputs
                  FROM sums) s
            JOIN matrices m ON m.model_name = s.model_name AND m.layer = s.layer + 1),
        outputs AS (
            SELECT *, list_transform(raw_scores, lambda x: exp(x - list_max(raw_scores))) AS powers
            FROM sums JOIN (SELECT model_name, labels, len(layers) - 1 AS layer FROM {models})
            USING (model_name, layer))
        SELECT model_name, row_key, labels, raw_scores,
               list_transform(powers, lambda x: x / list_sum(powers)) AS probability,
               list_position(raw_scores, list_max(raw_scores)) - 1 AS prediction,
               labels[prediction + 1] AS predicted_stars,
               1 / list_sum(powers) AS confidence
        FROM outputs)"""


def scored(relation: str, key_col: str, models: str = PRODUCTION_MODEL) -> str:
    """Build a subquery that scores tokenized rows with each given model. ``key_col`` must be unique."""
    return f"""(
        WITH unscored AS MATERIALIZED (SELECT * FROM {relation}),
        pairs AS (
            SELECT model_name, len(idf) AS width, {key_col} AS row_key, words FROM unscored, {models}),
        bucket_counts AS (
            SELECT model_name, row_key, bucket, count(*) AS tf
            FROM {token_buckets("pairs", "width")} GROUP BY ALL)
        SELECT * FROM unscored JOIN {forward_pass("bucket_counts", models)} ON row_key = {key_col})"""

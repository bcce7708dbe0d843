"""Shared DuckDB SQL fragments for the reference SQL of the jobs.

The reference SQL states each job's result independently of Spark, over the
same tables registered as views under their names. DuckDB regular
expressions (RE2) accept the same Unicode classes as the Spark rules. Its
``lower`` maps U+0130 to a plain 'i', while Unicode (and Spark) give 'i'
followed by U+0307, so that one mapping is written out.
"""

from __future__ import annotations

SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
NON_SPACE = r"[^\t-\r\x1c-\x1f\x85\p{Z}]"
WORD = r"[\p{L}\p{N}_]"


def _rx(inner: str, pattern: str, flags: str = "g") -> str:
    return f"regexp_replace({inner}, '{pattern}', '', '{flags}')"


def clean_sql(col: str, profile: str) -> str:
    """The cleaning profile as nested regexp_replace calls."""
    rules = {
        "train": [(r"\$" + WORD + "*", "g"), ("^RT" + SPACE + "+", ""), ("https?://" + NON_SPACE + "+", "g"),
                  ("#", "g")],
        "serve": [(r"\$" + WORD + "*", "g"), ("^RT" + SPACE + "+", ""), ("https?://" + NON_SPACE + "+", "g"),
                  ("#", "g"), ("@" + WORD + "*", "g"), (r"\p{Nd}+", "g")],
        "thai": [(r"\$", "g"), ("^RT" + SPACE + "+", ""), ("https?://" + NON_SPACE + "+", "g"), ("#", "g"),
                 ("@" + WORD + "*", "g")],
    }[profile]
    out = col
    for pattern, flags in rules:
        out = _rx(out, pattern, flags)
    return out


def tokens_sql(cleaned: str) -> str:
    """Lower-cased plain tokens of a cleaned text; runs right after '@' are dropped."""
    found = f"regexp_extract_all({cleaned}, '@?[\\p{{L}}\\p{{N}}\\p{{M}}_]+')"
    return (f"list_transform(list_filter({found}, lambda x: x[1] <> '@'), "
            f"lambda x: lower(replace(x, 'İ', 'i̇')))")


def model_tokens_sql(col: str, profile: str) -> str:
    """Plain tokens of the profile with stop words removed (needs CTE ``sw(words)``)."""
    return f"list_filter({tokens_sql(clean_sql(col, profile))}, lambda t: NOT list_contains(sw.words, t))"


STOP_CTE = "sw AS (SELECT list(word) AS words FROM stop_words)"
VALID_CTE = ("valid AS (SELECT post_id, text, CASE WHEN label = 1 THEN 1 ELSE 0 END AS class "
             "FROM labelled_posts WHERE text IS NOT NULL AND label IN (-1, 0, 1))")


def model_cte(name: str = "polarity-nb", version: int = 3) -> str:
    return (f"mv AS (SELECT logprior FROM model_versions WHERE model_name = '{name}' AND version = {version}), "
            f"mw AS (SELECT token, weight FROM model_weights WHERE model_name = '{name}' AND version = {version})")


def scores_cte(name: str = "polarity-nb", version: int = 3) -> str:
    """CTE ``scores(post_id, score)`` over distinct posts with the given stored version."""
    return f"""{STOP_CTE}, {model_cte(name, version)},
posts AS (SELECT DISTINCT ON (post_id) post_id, text FROM labelled_posts),
toks AS (SELECT post_id, unnest({model_tokens_sql('text', 'serve')}) AS token FROM posts, sw),
sums AS (SELECT toks.post_id, sum(mw.weight) AS s FROM toks JOIN mw ON toks.token = mw.token GROUP BY toks.post_id),
scores AS (SELECT posts.post_id,
  CASE WHEN posts.text IS NULL THEN NULL ELSE (SELECT logprior FROM mv) + coalesce(sums.s, 0.0) END AS score
  FROM posts LEFT JOIN sums ON posts.post_id = sums.post_id)"""


def polarity_sql(score: str) -> str:
    return (f"CASE WHEN {score} IS NULL OR isnan({score}) THEN NULL WHEN {score} <= -0.1 THEN -1 "
            f"WHEN {score} <= 0.1 THEN 0 ELSE 1 END")


def binary_sql(score: str) -> str:
    return f"CASE WHEN {score} IS NULL OR isnan({score}) THEN NULL WHEN {score} > 0 THEN 1 ELSE 0 END"


def ratio_sql(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0), 0.0)"


def metrics_select(prefix: str = "") -> str:
    """accuracy, precision, recall, f1 from columns tp, fp, fn, tn, n."""
    p = ratio_sql("tp", "tp + fp")
    r = ratio_sql("tp", "tp + fn")
    return (f"round({ratio_sql('tp + tn', 'n')}, 6) AS accuracy, round({p}, 6) AS precision, "
            f"round({r}, 6) AS recall, round({ratio_sql(f'2 * ({p}) * ({r})', f'({p}) + ({r})')}, 6) AS f1")

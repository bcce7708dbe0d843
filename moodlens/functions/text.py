"""Text cleaning and tokenizing as Column expressions.

All rules run inside the JVM (``regexp_replace``, ``regexp_extract_all`` and
array higher-order functions), so they stay in whole-stage code generation and
need no Python worker.

Character classes follow Python's Unicode-aware ``re`` semantics, which the
model's rules were written for; Java's defaults are ASCII-only:

* word character: a Unicode letter or number, or underscore;
* digit: a Unicode decimal digit;
* space: Unicode white space (Python's ``str.isspace``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}_]"
DIGIT = r"\p{Nd}"
SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
NON_SPACE = r"[^\t-\r\x1c-\x1f\x85\p{Z}]"

# The 32 ASCII punctuation characters in code-point order (Python's string.punctuation).
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Deletion rules, in the order applied. Each deletes every match.
_TICKER = r"\$" + WORD + "*"
_DOLLAR = r"\$"
_RETWEET = "^RT" + SPACE + "+"
_URL = "https?://" + NON_SPACE + "+"
_HASH = "#"
_MENTION = "@" + WORD + "*"
_NUMBER = DIGIT + "+"

CLEAN_PROFILES = {
    # Training keeps mentions and digits; the tokenizer later drops handles.
    "train": [_TICKER, _RETWEET, _URL, _HASH],
    # Scoring also deletes mentions and digits.
    "serve": [_TICKER, _RETWEET, _URL, _HASH, _MENTION, _NUMBER],
    # Thai posts keep the ticker text and digits.
    "thai": [_DOLLAR, _RETWEET, _URL, _HASH, _MENTION],
}

# A plain token: a maximal run of letters, numbers, combining marks and
# underscores that does not directly follow '@' (a handle).
_TOKEN_CHAR = r"[\p{L}\p{N}\p{M}_]"
PLAIN_TOKEN = r"(?<![@\p{L}\p{N}\p{M}_])" + _TOKEN_CHAR + "+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text, profile: str = "serve") -> Column:
    """Apply one cleaning profile (``train``, ``serve`` or ``thai``); null stays null."""
    out = _col(text)
    for pattern in CLEAN_PROFILES[profile]:
        out = F.regexp_replace(out, F.lit(pattern), F.lit(""))
    return out


def plain_tokens(text) -> Column:
    """Lower-case word tokens of an already cleaned text, order and repeats kept.

    Punctuation, emoticons and emoji separate tokens and vanish; runs right
    after '@' are handles and are dropped. Null gives null, blank gives [].
    """
    found = F.regexp_extract_all(_col(text), F.lit(PLAIN_TOKEN), 0)
    return F.transform(found, lambda t: F.lower(t))


def model_tokens(text, profile: str, stop_words: list[str]) -> Column:
    """Clean with ``profile``, tokenize, then drop stop words."""
    return drop_stopwords(plain_tokens(clean_text(text, profile)), stop_words)


def full_tokens(text, profile: str, stop_words: list[str]) -> Column:
    """Clean with ``profile``, tokenize as social-media text, then drop stop words and punctuation."""
    return drop_punctuation(drop_stopwords(social_tokens(clean_text(text, profile)), stop_words))


def drop_stopwords(tokens, stop_words: list[str]) -> Column:
    """Remove tokens equal to a stop word; order and repeats of the rest are kept."""
    words = sorted(set(stop_words))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def space_split(text) -> Column:
    """Split at runs of Unicode white space, dropping empty pieces."""
    parts = F.split(_col(text), SPACE + "+")
    return F.filter(parts, lambda t: t != F.lit(""))


def drop_punctuation(tokens) -> Column:
    """Drop a token that is a contiguous substring of the ASCII punctuation string.

    ``!``, ``()`` and ``<=>`` go; ``:)``, ``:(`` and ``...`` stay.
    """
    punct = F.lit(PUNCTUATION)
    return F.filter(_col(tokens), lambda t: ~punct.contains(t))


# Social-media tokens, tried in this order at each position: URLs, emoticons,
# HTML tags, arrows, hashtags and mentions, e-mail addresses, words with inner
# apostrophes or dashes, numbers with separators, other word runs, ellipses,
# and any other single non-space character.
_EYES, _NOSE, _MOUTH = "[:;=8]", "[-^o*']?", r"[()\[\]{}|/\\@DdPp]"
# A face that begins or ends with a letter or digit must not continue a word: "8pm" is no face.
_WORD = r"[\p{L}\p{N}]"
_EMOTICON = (
    f"(?:(?<!{_WORD})|(?!{_WORD}))"
    + f"(?:[<>]?{_EYES}{_NOSE}{_MOUTH}|{_MOUTH}{_NOSE}{_EYES}[<>]?|<3)"
    + f"(?:(?!{_WORD})|(?<!{_WORD}))"
)
SOCIAL_TOKEN = (
    r"https?://" + NON_SPACE + "+"
    + "|" + _EMOTICON
    + r"|<[^>\s]+>"
    + r"|-+>|<-+"
    + r"|[#@][\p{L}\p{N}\p{M}_]+"
    + r"|[\p{L}\p{N}_.+\-]+@[\p{L}\p{N}\-]+(?:\.[\p{L}\p{N}\-]+)+"
    + r"|[\p{L}\p{M}](?:[\p{L}\p{M}]|['\-_])+[\p{L}\p{M}]"
    + r"|[+\-]?\p{N}+[,/.:\-]\p{N}+[+\-]?"
    + r"|[\p{L}\p{N}\p{M}_]+"
    + r"|\.(?:\s*\.)+"
    + "|" + NON_SPACE
)
_EMOTICON_ONLY = "^" + _EMOTICON + "$"
# HTML entities decoded before tokenizing, as (entity, character).
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]


def social_tokens(text, strip_handles: bool = True, reduce_len: bool = True) -> Column:
    """Social-media tokenizer: words, numbers, emoticons, URLs and symbols.

    HTML entities are decoded, runs of three or more of one character are
    cut to three, handles (``@name``) are dropped, and every token but
    emoticons is lower-cased.
    """
    out = _col(text)
    for entity, char in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    if reduce_len:
        out = F.regexp_replace(out, F.lit(r"(.)\1{2,}"), F.lit("$1$1$1"))
    toks = F.regexp_extract_all(out, F.lit(SOCIAL_TOKEN), 0)
    if strip_handles:
        toks = F.filter(toks, lambda t: ~t.rlike(r"^@[\p{L}\p{N}\p{M}_]+$"))
    return F.transform(
        toks, lambda t: F.when(t.rlike(_EMOTICON_ONLY), t).otherwise(F.lower(t)))

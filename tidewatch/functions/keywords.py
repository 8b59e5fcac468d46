"""Keyword flags: is a record about AI?"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# AI keywords for community posts, matched in title + ' ' + body.
POST_KEYWORDS = (
    "ai",
    "artificial intelligence",
    "machine learning",
    "deep learning",
    "neural network",
    "nlp",
    "computer vision",
    "tensorflow",
    "pytorch",
)

# AI keywords for code repositories, matched in name + ' ' + description.
REPO_KEYWORDS = (
    "machine learning",
    "artificial intelligence",
    "deep learning",
    "neural",
    "tensorflow",
    "pytorch",
    "opencv",
    "nlp",
)

# AI keywords for coins, matched in name + ' ' + id.
COIN_KEYWORDS = (
    "ai",
    "artificial",
    "machine",
    "neural",
    "deep",
    "learning",
    "intelligence",
    "bot",
    "automated",
    "algorithm",
    "compute",
)

# A character that counts as part of a word: any Unicode letter or decimal digit.
WORD_CHAR = r"\p{L}\p{Nd}"


def joined_lower(cols: Sequence[str | Column]) -> Column:
    """Lower-cased text of the columns joined by single spaces; NULL counts as ''."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        col = F.col(c) if isinstance(c, str) else c
        if i:
            parts.append(F.lit(" "))
        parts.append(F.coalesce(col.cast("string"), F.lit("")))
    return F.lower(F.concat(*parts))


def whole_word_pattern(keywords: Sequence[str]) -> str:
    """Regex matching any keyword not touching a letter or digit on either side."""
    alternatives = "|".join(re.escape(k) for k in sorted(keywords, key=len, reverse=True))
    return f"(?<![{WORD_CHAR}])(?:{alternatives})(?![{WORD_CHAR}])"


def keyword_flag(cols: Sequence[str | Column], keywords: Sequence[str], whole_word: bool = False) -> Column:
    """True when the joined, lower-cased text contains any keyword; never NULL.

    By default a keyword matches as a plain substring (so 'ai' matches 'said').
    With ``whole_word`` the characters around a match must not be letters or digits.
    """
    text = joined_lower(cols)
    if not keywords:
        return F.lit(False)
    if whole_word:
        return text.rlike(whole_word_pattern(keywords))
    flag = None
    for k in keywords:
        hit = text.contains(k.lower())
        flag = hit if flag is None else (flag | hit)
    return flag


def post_flag(whole_word: bool = False) -> Column:
    return keyword_flag(["title", "selftext"], POST_KEYWORDS, whole_word)


def repo_flag() -> Column:
    return keyword_flag(["name", "description"], REPO_KEYWORDS)


def coin_flag() -> Column:
    return keyword_flag(["name", "id"], COIN_KEYWORDS)

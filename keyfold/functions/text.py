"""Text column functions: lower-casing and word tokenization.

Tokenization follows Java's ``String.split("\\W+")`` on lower-cased text,
which the word-count application applies to every line:

* ``\\W`` is ASCII-only, so words are runs of ``[A-Za-z0-9_]`` and every other
  character (including non-ASCII letters: ``café`` gives ``caf``) separates;
* trailing empty strings are dropped, but a leading separator run yields one
  leading empty token;
* empty text gives the single empty token, and text with no word character
  gives no token at all.

Spark's ``split`` keeps a trailing empty string, so it is dropped afterwards.
The time taken follows the text's length, however long its separator runs are.  Everything stays a JVM expression inside codegen.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that form words: ASCII letters, digits and underscore.
WORD_CHARS = "A-Za-z0-9_"


# Letters that Turkish, Azerbaijani or Lithuanian rules lower in their own way.
LOCAL_UPPER, LOCAL_LOWER = string.ascii_uppercase + "ÌÍĨĮ", string.ascii_lowercase + "ìíĩį"


def lower_text(col: Column) -> Column:
    """Lower-case by Unicode rules without a locale (``İ`` gives ``i̇``).

    The letters that some JVM locales lower differently are mapped first.
    """
    return F.lower(F.translate(F.replace(col, F.lit("\u0130"), F.lit("i\u0307")), LOCAL_UPPER, LOCAL_LOWER))


def tokens(col: Column, word_chars: str = WORD_CHARS) -> Column:
    """Array of word tokens of a text column, as described above.

    Null text gives null (no tokens).  ``word_chars`` is a regex character
    class body, so another alphabet can be used.
    """
    sep = f"[^{word_chars}]+"
    has_word = col.rlike(f"[{word_chars}]")
    parts = F.split(col, sep)
    return (F.when(col.isNull(), F.lit(None))
            .when(col == "", F.array(F.lit("")))
            .when(~has_word, F.array().cast("array<string>"))
            .otherwise(F.when(F.element_at(parts, -1) == "",
                              F.slice(parts, F.lit(1), F.size(parts) - 1)).otherwise(parts)))

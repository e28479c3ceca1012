"""A plain-Python statement of the word rules, for brute-force checks of small inputs."""

import re

_DELETE = re.compile(r"[!-/:-@\[-`{-~0-9]")
_SEPARATORS = re.compile(r"[ \t\n\r\f]+")


def words(text):
    """Words of a text: delete ASCII punctuation and digits, lower-case, split at the five separators."""
    if text is None:
        return []
    return [w for w in _SEPARATORS.split(_DELETE.sub("", text).lower()) if w]


def utf16_length(word):
    return len(word.encode("utf-16-le")) // 2


def bucket(length):
    if length <= 4:
        return "short"
    if length <= 7:
        return "medium"
    if length <= 10:
        return "long"
    return "extra-long"

"""Tokenization and lexeme normalization for the plain and full token grammars."""

import json
import re
from collections.abc import Collection, Iterator

from dossier.functions.stemmer import stem

# Matches consecutive JSON escapes. Unrolling the first one lets the regex engine skip ahead to the next backslash.
_ESCAPE = r'\\(?:u[0-9a-fA-F]{4}|["\\/bfnrt])'
_ESCAPES = re.compile(f"{_ESCAPE}(?:{_ESCAPE})*")
_ALPHANUMERIC_RUN = re.compile(r"[^\W_]+")

# Token types of the full grammar, in order of precedence. The length limits are those of email addresses
# and hostnames, and keep matching linear on long runs of punctuation and letters.
_HOST = r"(?:[a-z0-9][a-z0-9_-]{0,62}\.){1,126}[a-z]{2,63}(?![^\W_])"
_PART = r"\d*[^\W\d_][^\W_]*"
_TOKEN = re.compile(
    rf"""(?P<ignored>   [a-z]{{2,16}}:// | &\#?[a-z0-9]{{1,32}}; )
       | (?P<email>     [a-z0-9][a-z0-9._-]{{0,63}}@{_HOST} )
       | (?P<url>       (?P<host>{_HOST}(?::\d+)?) (?P<path>/[\w./~%&=?\#+:@-]*[\w/])? )
       | (?P<version>   \d+(?:\.\d+){{2,}} )
       | (?P<number>    [-+]?\d+(?:\.\d+)?(?:e[-+]?\d+)?(?![^\W_]) )
       | (?P<file>      (?<!\w)(?:/\w+|\w+[./]\w+)(?:[./-]\w+)* )
       | (?P<compound>  {_PART}(?:-{_PART})+ )
       | (?P<word>      [^\W_]+ )""",
    re.VERBOSE | re.IGNORECASE,
)
TOKEN_PUNCTUATION = "./~%&=?#+:;@_-"


def decode_escapes(text: str) -> str:
    """Decode the JSON escapes in any text, leaving malformed ones unchanged."""
    return (
        _ESCAPES.sub(lambda match: json.loads(f'"{match[0]}"'), text)
        if "\\" in text
        else text
    )


def to_lexeme(word: str, stop_words: Collection[str]) -> str | None:
    """Lowercase the word, then stem it unless it contains a digit. Return None for a stop word."""
    word = word.lower()
    if word in stop_words:
        return None
    has_digit = not word.isalpha() and any(map(str.isdecimal, word))
    return word if has_digit else stem(word)


def extract_words(text: str) -> Iterator[str]:
    """Yield maximal runs of letters and decimal digits in order. Other numerals, like superscripts, are separators."""
    for match in _ALPHANUMERIC_RUN.finditer(text):
        if match[0].isascii():
            yield match[0]
        else:
            yield from "".join(
                char if char.isalpha() or char.isdecimal() else " " for char in match[0]
            ).split()


def plain_lexemes(text: str, stop_words: Collection[str]) -> list[str | None]:
    """Return one lexeme per word in order, using the plain grammar, with None for stop words."""
    is_single_word = text.isascii() and text.isalnum()
    return [
        to_lexeme(word, stop_words)
        for word in ([text] if is_single_word else extract_words(text))
    ]


def lexeme_prefix(lexeme: str) -> str:
    """Return a lowercase prefix of every word with this lexeme. Stemming rewrites at most a stem's last two letters."""
    return lexeme[:-2]


def grammar_lexemes(text: str, stop_words: Collection[str]) -> list[str | None]:
    """Return one lexeme per word position, using the full grammar, with None for stop words.

    Email addresses, hosts, versions, numbers and file paths are single tokens. A URL is followed by its host and
    path, and a hyphenated word by its parts. URL schemes and character entities don't occupy a position.
    """
    lexemes = []
    for match in _TOKEN.finditer(text):
        token_type, token = match.lastgroup, match[0]
        if token_type == "word":
            lexemes.append(to_lexeme(token, stop_words))
        elif token_type == "compound":
            lexemes.extend(
                to_lexeme(word, stop_words) for word in (token, *token.split("-"))
            )
        elif match["path"]:
            lexemes.extend(
                url_part.lower() for url_part in match.group("url", "host", "path")
            )
        elif token_type != "ignored":
            lexemes.append(token.lower())
    return lexemes

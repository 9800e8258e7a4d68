"""Java regular expressions for indicator extraction.

Word boundaries and digits follow Unicode rules: a word character is a letter,
a number or ``_`` in any script, and ``\\p{Nd}`` is any decimal digit. So a
non-ASCII digit or letter right next to a candidate blocks the match.
"""

from __future__ import annotations

import string

from alertsmith import config

WORD = r"[\p{L}\p{N}_]"
# Boundary before a word character / after a word character.
START = rf"(?<!{WORD})"
END = rf"(?!{WORD})"

# Java looks single Latin characters up in a table, but compares ranges one by one, so frequent classes list theirs.
_AZ, _09 = string.ascii_letters, string.digits
# Rules out most places inside words before a costlier look at the text. START must still follow.
_FRESH = rf"(?<![{_AZ}{_09}_])"

_OCTET = r"(?:25[0-5]|2[0-4]\p{Nd}|1\p{Nd}{2}|[1-9]?\p{Nd})"
# Dotted quad of octets 0-255 without leading zeros.
IPV4 = rf"{_FRESH}(?=\p{{Nd}}{{1,3}}+\.){START}(?:{_OCTET}\.){{3}}{_OCTET}{END}"

# http or https in any case, up to white space, < > " ' ) ] } , or ;.
URL = r"(?iU)https?://[^\s\x{1c}-\x{1f}<>\"')\]},;]+"

# Host of a URL written with a lower-case scheme: up to '/', ':' or white space.
URL_HOST = r"(?U)https?://([^/:\s\x{1c}-\x{1f}]+)"

# The letters a-z in any case, with the four others that Unicode folds to one of them.
_LETTERS = rf"{_AZ}\x{{130}}\x{{131}}\x{{17f}}\x{{212a}}"
_LABEL = rf"[{_LETTERS}{_09}-]"

# DNS labels (1-63 letters, digits, inner hyphens) divided by dots, the last one
# a listed suffix. Numbers with dots and words that no dot follows are passed over
# at once. After the first label, the name is taken one character at a
# time, and what no name may hold is ruled out by looking back, so names of any
# number of labels match without recursion. Each look-behind has one length:
# with several, every character is tried against all lengths in between. The
# suffix is compared last, and only where a word ends.
DOMAIN = (rf"{_FRESH}(?=[{_09}.-]*+[{_LETTERS}])(?={_LABEL}{{1,63}}+\.){START}"
          rf"[{_LETTERS}{_09}](?:{_LABEL}{{0,61}}[{_LETTERS}{_09}])?\."
          rf"(?:[{_LETTERS}{_09}.-](?<!\.\.|\.-|-\.)(?<!{_LABEL}{{64}}))+"
          rf"{END}(?<=\.(?iu:{'|'.join(config.DOMAIN_SUFFIXES)}))")

_HEX = f"[{string.hexdigits}]"
# A word of 32, 40 or 64 hexadecimal digits: an MD5, SHA-1 or SHA-256 digest.
DIGEST = rf"{_FRESH}(?={_HEX}{{32}}){START}{_HEX}{{32}}(?:{_HEX}{{8}}(?:{_HEX}{{24}})?)?{END}"

# Local part, '@', host, '.', and a suffix of two or more letters. The local part
# starts at a word boundary, either with a word character or with a sign.
EMAIL = (rf"(?:(?=[{_AZ}{_09}_]){_FRESH}{START}|(?=[.%+-])(?<={WORD}))[{_AZ}{_09}._%+-]++"
         rf"@[a-zA-Z0-9.-]+\.[a-zA-Z]{{2,}}{END}")

"""Generate secret tagger training data by injecting synthetic credentials and hard negatives into corpus passages.

Real secrets are too rare and too sensitive to label. All generated values are random and grant no access.
"""

from __future__ import annotations

import random
import re
import string

Span = tuple[int, int]

# In the templates below, "{x:m-n}" expands to between m and n random characters from alphabet x.
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "d": string.digits,
    "h": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "s": "!#$%&*@",
    "u": string.ascii_letters + string.digits + "_-",
    "U": string.ascii_uppercase,
}
# Credentials that are identifiable by format alone.
STANDALONE_SECRET_FORMATS = (
    "ghp_{a:36-36}",
    "sk-{a:32-48}",
    "sk_live_{a:24-32}",
    "xoxb-{d:11-12}-{a:24-24}",
    "AIza{u:35-35}",
    "glpat-{u:20-20}",
    "{l:2-4}_{a:24-40}",
    "eyJ{u:17-33}.eyJ{u:24-70}.{u:43-43}",
    "{a:32-48}",
)
# Values that count as credentials only when assigned to a secret name.
CONTEXTUAL_SECRET_FORMATS = (
    "{a:10-24}",
    "{b:40-40}",
    "{b:22-42}=",
    "{b:22-42}==",
    "{h:20-40}",
    "{U:1-1}{l:4-8}{d:2-4}",
    "{U:1-1}{l:3-6}{d:1-2}{s:1-1}{a:3-6}",
)
NON_SECRET_FORMATS = (
    "{h:8-8}-{h:4-4}-{h:4-4}-{h:4-4}-{h:12-12}",
    "{l:2-12}.{d:1-3}@{l:4-6}{d:1-1}.example.com",
    "{l:12-30}",
    "https://example.org/{l:3-9}/{l:4-9}-{d:1-4}.html",
    "/usr/{l:3-5}/{l:4-8}_{l:3-8}/{l:3-8}{d:1-1}.txt",
    "{U:8-28}",
    "v{d:1-1}.{d:1-2}.{d:1-2}",
    "{d:1-3}.{d:1-3}.{d:1-3}.{d:1-3}",
    "{d:4-19}",
    "+1 ({d:3-3}) 555-{d:4-4}",
    "{h:7-10}",
    "20{d:2-2}-0{d:1-1}-1{d:1-1}T0{d:1-1}:{d:2-2}:00Z",
    "{l:3-6}{U:1-1}{l:3-8}{U:1-1}{l:3-8}{U:1-1}{l:3-8}",
    "{U:3-8}_{U:3-8}_{U:2-6}",
    "{l:3-8}_{l:3-8}_{l:2-6}",
    "{U:2-4}-{U:1-1}{l:5-8}-{U:1-1}{l:5-9}",
    "{U:2-2}{d:18-22}",
)
PLACEHOLDERS = (
    "none",
    "null",
    "true",
    "required",
    "expired",
    "$VALUE",
    "<hidden>",
    "********",
    "{l:2-7}",
)
SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "db_pass",
    "passphrase",
    "secret",
    "client_secret",
    "token",
    "access_token",
    "api_key",
    "apiKey",
    "SECRET_KEY",
    "AUTH",
    "credentials",
    "private_key",
    "X-Api-Key",
)
NON_SECRET_NAMES = (
    "name",
    "id",
    "request_id",
    "host",
    "path",
    "version",
    "user",
    "created",
    "LOG_LEVEL",
    "{l:3-9}",
)
# Context templates, where "%v" is the value and "%n" is its name.
ASSIGNMENT_TEMPLATES = (
    '%n = "%v"',
    "%n=%v",
    "%n: %v",
    '"%n": "%v",',
    "export %n='%v'",
    "%n = %v;",
)
INLINE_TEMPLATES = ("%v", "%v", "(%v)", "%v.", "%v,", '"%v"')
SECRET_CONTEXT_TEMPLATES = (
    "Authorization: Bearer %v",
    "-----BEGIN {U:2-7} PRIVATE KEY-----\n%v\n-----END {U:2-7} PRIVATE KEY-----",
)

# Each spec is (context templates, names, value formats, is_secret).
_EXAMPLE_SPECS = (
    (ASSIGNMENT_TEMPLATES, SECRET_NAMES, CONTEXTUAL_SECRET_FORMATS, True),
    (
        ASSIGNMENT_TEMPLATES,
        SECRET_NAMES + NON_SECRET_NAMES,
        STANDALONE_SECRET_FORMATS,
        True,
    ),
    (INLINE_TEMPLATES, NON_SECRET_NAMES, STANDALONE_SECRET_FORMATS, True),
    (
        SECRET_CONTEXT_TEMPLATES,
        NON_SECRET_NAMES,
        ("{b:64-64}", "{b:22-62}==", "{u:24-64}"),
        True,
    ),
    (ASSIGNMENT_TEMPLATES, NON_SECRET_NAMES, NON_SECRET_FORMATS + PLACEHOLDERS, False),
    ((*ASSIGNMENT_TEMPLATES, "the %n %v"), SECRET_NAMES, PLACEHOLDERS, False),
    (INLINE_TEMPLATES, NON_SECRET_NAMES, NON_SECRET_FORMATS, False),
)


def inject_snippet(
    passage: str, secret_spans: list[Span], seed: int
) -> tuple[str, list[Span]]:
    """Insert one or more synthetic snippets at a word boundary and return the new text and all its secret spans."""
    rng = random.Random(seed)
    last_secret_end = max((end for _, end in secret_spans), default=0)
    boundaries = [
        match.start()
        for match in re.finditer(" ", passage)
        if match.start() >= last_secret_end
    ]
    insert_pos = rng.choice([*boundaries, len(passage)])
    separator, num_snippets = rng.choice([(" ", 1), (" ", 1), ("\n", 1), ("\n", 6)])

    text = passage[:insert_pos]
    spans = list(secret_spans)
    for _ in range(num_snippets):
        contexts, names, values, is_secret = rng.choice(_EXAMPLE_SPECS)
        context, name, value = (
            _fill_template(rng.choice(templates), rng)
            for templates in (contexts, names, values)
        )
        prefix, suffix = context.replace("%n", name).split("%v")
        text += separator + prefix
        if is_secret:
            spans.append((len(text), len(text) + len(value)))
        text += value + suffix
    return text + separator + passage[insert_pos + 1 :], spans


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_chars(match: re.Match) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
            )
        )

    return re.sub(r"\{(\w):(\d+)-(\d+)\}", generate_chars, template)

"""Synthetic credentials in formats published by their issuers, for scans that lack real examples."""

from random import Random
from string import ascii_letters, ascii_uppercase, digits

_BASE62 = ascii_letters + digits
_URL_SAFE = _BASE62 + "-_"

# Each format is a sequence of (prefix, alphabet, min_length, max_length) parts: a literal prefix followed
# by min_length to max_length random characters from the alphabet.
PUBLISHED_FORMATS = {
    "aws": [("ASIA", ascii_uppercase + "234567", 16, 16)],
    "github": [("gh", "pousr", 1, 1), ("_", _BASE62, 36, 36)],
    "gitlab": [("glpat-", _URL_SAFE, 20, 20)],
    "google": [("AIza", _URL_SAFE, 35, 35)],
    "jwt": [
        ("eyJ", _URL_SAFE, 17, 60),
        (".eyJ", _URL_SAFE, 20, 120),
        (".", _URL_SAFE, 43, 86),
    ],
    "npm": [("npm_", _BASE62, 36, 36)],
    "sendgrid": [("SG.", _URL_SAFE, 22, 22), (".", _URL_SAFE, 43, 43)],
    "slack": [("xoxb-", digits, 10, 13), ("-", digits, 10, 13), ("-", _BASE62, 24, 24)],
    "stripe": [("sk_live_", _BASE62, 24, 99)],
}


def generate_sample_tokens(name: str, count: int = 200, seed: int = 0) -> list[str]:
    """Generate random tokens in the named published format. None of them is a real credential."""
    rng = Random(f"{name} {seed}")

    def generate_part(
        prefix: str, alphabet: str, min_length: int, max_length: int
    ) -> str:
        return prefix + "".join(
            rng.choices(alphabet, k=rng.randint(min_length, max_length))
        )

    return [
        "".join(generate_part(*spec) for spec in PUBLISHED_FORMATS[name])
        for _ in range(count)
    ]

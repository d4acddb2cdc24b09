"""Synthetic training data for the secret scanner, for teams that have no reviewed findings yet.

Real credentials must not be collected as training data. These examples are random strings formatted
as credentials or as common false positives, embedded in text from the corpus to be scanned.
"""

import base64
import random
import string
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.llm.secret_scan import extract_excerpt, find_candidates
from candlewick.llm.training import MEGABYTE, sample_texts

_ALPHANUMERIC = string.ascii_letters + string.digits

_NAMES = (
    """account admin backup build cache client config data default file handler index
manager model module page query reader release report request server service session settings
source status storage stream test update user value version worker""".split()
)

# Well-known service token prefixes.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "npm_",
    "hf_",
    "SG.",
)

_CREDENTIAL_NAMES = """password passwd pwd db_pass passphrase secret client_secret token
access_token api_key apiKey private_key secret_key auth credentials""".split()

_NON_SECRET_NAMES = (
    """commit sha256 md5 checksum digest etag revision id request_id order invoice
serial uuid build version""".split()
)

_PLACEHOLDERS = (
    """changeme example required optional string undefined <password> <your-token>
YOUR_API_KEY your-token-here xxxxxxxxxxxxxxxx ******** ${PASSWORD} {{secret}} [secret
000000000000 INSERT_KEY_HERE""".split()
)


class _ExampleGenerator:
    def __init__(self, words: Sequence[str], seed: int):
        self.random = random.Random(seed)
        self.words = [*words, *_NAMES]

    def pick(self, *options):
        return self.random.choice(options)

    def run(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.random.choices(alphabet, k=self.random.randint(min_length, max_length))
        )

    def names(self, min_count: int, max_count: int) -> list[str]:
        return self.random.sample(_NAMES, self.random.randint(min_count, max_count))

    def prose(self) -> str:
        start = self.random.randrange(len(self.words))
        return " ".join(self.words[start : start + self.pick(0, 5, 5, 5)])

    def assignment(self, names: Sequence[str]) -> tuple[str, str]:
        name = self.pick(str.lower, str.upper, str.title, str)(self.pick(*names))
        quote = self.pick("", '"', "'")
        return (
            self.pick(f"{name}=", f"{name} = ", f"{name}: ", f'"{name}": ') + quote,
            quote,
        )

    def hexadecimal(self) -> str:
        hex_digits = self.random.randbytes(self.pick(8, 12, 16, 20, 32)).hex()
        uuid_str = str(uuid.UUID(int=self.random.getrandbits(128)))
        return self.pick(hex_digits, hex_digits, hex_digits.upper(), uuid_str)

    def token(self) -> str:
        encoded = base64.b64encode(
            self.random.randbytes(self.random.randint(18, 66))
        ).decode()
        return self.pick(
            self.pick(*_TOKEN_PREFIXES) + self.run(_ALPHANUMERIC, 24, 48),
            "AKIA" + self.run(string.ascii_uppercase + string.digits, 16, 16),
            "eyJ" + ".".join(self.run(_ALPHANUMERIC + "_-", 20, 44) for _ in range(3)),
            self.run(_ALPHANUMERIC, 20, 48),
            encoded,
        )

    def password(self) -> str:
        word_password = self.pick(*self.words).title() + self.run(string.digits, 1, 4)
        random_password = self.run(_ALPHANUMERIC + "!#$%&*", 8, 20)
        return self.pick(
            word_password + self.run("!#$%&*", 0, 1), random_password, random_password
        )

    def identifier(self) -> str:
        number = self.run(string.digits, 1, 4)
        return self.pick(
            self.pick("get", "set", "") + "".join(map(str.title, self.names(3, 5))),
            "_".join([*self.names(3, 5), number]).upper(),
            self.pick("_", "-", "/").join(
                [*self.names(2, 3), number, *self.names(1, 3)]
            ),
            "-".join([*self.random.choices(self.words, k=4), number]),
            self.run(string.digits, 16, 24),
        )

    def stand_in(self) -> str:
        """Generate a credential placeholder like those found in code and documentation."""
        name = "_".join(self.names(1, 2))
        return self.pick(
            self.pick(*_PLACEHOLDERS),
            self.pick("settings.", "self.", "config.", "args.", "get_") + name,
            self.pick("${%s}", "$%s", "<%s>", "os.environ[%s]", "YOUR_%s")
            % name.upper(),
            self.pick(*self.words),
        )

    def setting(self, is_secret: bool) -> tuple[str, str, str]:
        """Generate a secret or non-secret value in context, as ``(prefix, value, suffix)``."""
        credential = self.assignment(_CREDENTIAL_NAMES)
        bare = ("", "")
        in_url = (
            f"{self.pick('postgres', 'https', 'amqp')}://{self.pick(*_NAMES)}:",
            "@example.org",
        )
        bearer = "Authorization: Bearer ", ""
        in_prose = f"{self.pick(*_NON_SECRET_NAMES)} ", ""
        non_secret = self.pick(self.assignment(_NON_SECRET_NAMES), in_prose)
        if is_secret:
            options = [
                (credential, self.token),
                (credential, self.password),
                (credential, self.hexadecimal),
            ]
            options += [(bare, self.token)] * 2 + [
                (bearer, self.token),
                (in_url, self.password),
            ]
        else:
            options = [
                (context, self.stand_in)
                for context in (credential, credential, bearer, in_url)
            ]
            options += [
                (context, self.identifier) for context in (bare, bare, non_secret)
            ]
            options += [
                (context, self.hexadecimal)
                for context in (bare, non_secret, non_secret)
            ]
        (prefix, suffix), generate_value = self.pick(*options)
        return prefix, generate_value(), suffix


def generate_synthetic_findings(
    words: Sequence[str], num_passages: int, seed: int = 0
) -> Iterator[dict]:
    """Yield labelled scanner candidates from ``num_passages`` synthetic passages."""
    generator = _ExampleGenerator(words, seed)
    for _ in range(num_passages):
        is_secret = generator.random.random() < 0.4
        prefix, value, suffix = generator.setting(is_secret)
        left_context = generator.prose() + generator.pick(" ", " ", "\n") + prefix
        text = (
            left_context
            + value
            + suffix
            + generator.pick(" ", " ", "\n")
            + generator.prose()
        )
        for span in find_candidates(text):
            if span.start < len(left_context) + len(value) and span.end > len(
                left_context
            ):
                yield {
                    "kind": span.kind,
                    **extract_excerpt(text, span)._asdict(),
                    "is_secret": is_secret,
                }


def build_synthetic_training_set(
    docs: DataFrame, num_passages: int = 8_000, max_documents: int = 200
) -> DataFrame:
    """Build synthetic findings using text from at most ``max_documents`` documents (up to 1 MB)."""
    texts = sample_texts(docs, max_documents, MEGABYTE).drop_null().to_pylist()
    findings = generate_synthetic_findings(
        [w for w in " ".join(texts).split() if len(w) < 20], num_passages
    )
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(list(findings)))

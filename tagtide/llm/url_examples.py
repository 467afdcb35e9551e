"""Synthetic labelled URLs for bootstrapping a model on an unlabelled crawl.

The URLs are generated from rules. Benign hosts use common words, made-up words or acronyms, with
and without hyphens and numbers. Each blocked URL is an otherwise benign URL with exactly one abuse
signal, so a model has to learn each signal independently:

    trade       the host contains a gambling, pharmacy, adult, spam or advertising keyword
    generated   the host is a long random alphanumeric string
    numeric     the host is a raw IP address
    disguised   a long chain of subdomains imitates a sign-in page
    redirect    the query has many tracking parameters and a URL-encoded redirect target
    suffix      the host uses a top-level domain associated with bulk registration
"""

import random
from collections.abc import Iterator
from string import ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ABUSE_SIGNALS = ("trade", "generated", "numeric", "disguised", "redirect", "suffix")
URLS_PER_HOST = 2

# Vocabulary for benign host names and paths, covering common word endings.
BENIGN_WORDS = (
    "academy archive art bank best better bike biological book bridge cafe camp choir climate"
    " clinic club college community conference cooking country daily data design family farm"
    " festival film food forum free garden green guide harbor health history home hotel journal"
    " kitchen lab lake local market museum music nature north open origin park photo press radio"
    " river roads sailing school science scores shop south sport studio theatre tools town travel"
    " valley world"
).split()
# Host name keywords that indicate advertising, gambling, pharmacy and adult sites.
SPAM_WORDS = "ads adult bets betting casino escort pills poker porn slots spam viagra xxx".split()
# Keywords that phishing hosts use to imitate a sign-in page.
PHISHING_WORDS = (
    "account auth billing confirm login secure signin support update verify".split()
)
# Established top-level domains, and some associated with bulk registration.
COMMON_SUFFIXES = "com org net edu gov de fr es io".split()
SUSPICIOUS_SUFFIXES = "cf ga gq ml tk".split()


class _UrlGenerator(random.Random):
    def letters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def joined(self, words: list[str]) -> str:
        return self.choice(["", "-"]).join(self.sample(words, len(words)))

    def name(self) -> str:
        compound = self.joined(self.sample(BENIGN_WORDS, self.randint(1, 3)))
        invented = self.letters("aeiou" * 2 + ascii_lowercase, 4, 11)
        name = self.choice(
            [compound, compound, invented, self.letters(ascii_lowercase, 2, 6)]
        )
        return name + self.choice([*[""] * 9, str(self.randrange(100))])

    def host(self, signal: str | None) -> str:
        subdomains = self.choice([[], [], ["www"], ["m"], ["blog"]])
        name = self.name()
        provider = self.choice([[], [self.name()]])
        match signal:
            case "trade":
                filler_words = self.sample(BENIGN_WORDS, self.randrange(3))
                name = self.joined([self.choice(SPAM_WORDS), *filler_words])
            case "generated":
                name = self.letters(ascii_lowercase + digits * 2, 14, 26)
            case "numeric":
                return f"203.0.113.{self.randrange(256)}"
            case "disguised":
                subdomains = [
                    *self.sample(PHISHING_WORDS, self.randint(2, 4)),
                    self.name(),
                    "com",
                ]
        suffix = self.choice(
            SUSPICIOUS_SUFFIXES if signal == "suffix" else COMMON_SUFFIXES
        )
        return ".".join([*subdomains, name, *provider, suffix])

    def url(self, host: str, signal: str | None) -> str:
        segments = [
            self.letters(ascii_lowercase, 2, 2),
            self.name(),
            str(self.randrange(10**5)),
        ]
        path = "/".join(self.sample(segments, self.randrange(4))) + self.choice(
            ["", "/", ".html"]
        )
        num_params = (
            self.randint(4, 9) if signal == "redirect" else self.choice([0, 0, 1, 2, 3])
        )
        params = [
            f"{self.choice(BENIGN_WORDS)}={self.name()}" for _ in range(num_params)
        ]
        if signal == "redirect":
            params.append(f"to=https%3A%2F%2F{self.host(None)}%2F")
        query = "?" + "&".join(params) if params else ""
        return f"{self.choice(['http', 'https'])}://{host}/{path}{query}"


def generate_example_rows(num_hosts: int, seed: int = 0) -> Iterator[dict]:
    """Yield `url`, `blocked` and `flaw` for a few URLs per host. Half of the hosts are blocked."""
    generator = _UrlGenerator(seed)
    # Oversample the `trade` signal, since the model has to learn each of its keywords.
    weighted_signals = [*ABUSE_SIGNALS, "trade", "trade"]
    for host_index in range(num_hosts):
        signal = generator.choice(weighted_signals) if host_index % 2 else None
        host = generator.host(signal)
        for _ in range(URLS_PER_HOST):
            yield {
                "url": generator.url(host, signal),
                "blocked": signal is not None,
                "flaw": signal,
            }


def create_synthetic_labels(
    spark: SparkSession, num_hosts: int = 4000, seed: int = 0
) -> DataFrame:
    """Create synthetic training data for `train_url_model`. Add reviewed labels when available."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(generate_example_rows(num_hosts, seed)))
    )

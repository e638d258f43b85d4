"""Small synthetic corpora for the tests."""

import random
import re

from lendscope.llm.token_ids import resolve_tokenizer_path

BYTE_BPE_PATH = resolve_tokenizer_path("byte_bpe_50k.json")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "a a a a",
    "  leading and trailing  ",
    "tabs\tand\r\nline ends\n\n\nkept \n \n here",
    "no break　spaces are   letters\x1c\x85",
    "ÉCOLE École école İstanbul STRASSE",
    "emoji 🙂🙃 and 汉字 and \U0001d518 and é",
    "nul\x00inside \x00 words",
    "it's they're 12,345.67 <|endoftext|> x\n <|endoftext|>y ▁ marks▁",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words):
    """Generate a single line of synthetic words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word():
        synthetic_word = "".join(
            rng.choice(["ka", "lo", "min", "ter", "os", "vi", "run", "pel"])
            for _ in range(4)
        )
        return (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.25
            else synthetic_word
        )

    return " ".join(generate_word() for _ in range(n_words))


def replace_words(text, seed, n_edits):
    """Replace `n_edits` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def create_documents_df(spark, rows):
    """Create a DataFrame with at most three partitions from (doc_id, text) pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )

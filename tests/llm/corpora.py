"""Small synthetic text corpora for tests."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

from tagloom.llm.batches import arrow_schema, rows_to_columns

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34 !!",
    "héllo 世界 🙂 x y",
    "a\x00b " * 3,
    "z" * 70_000,
]
# Column names the operators use internally, added to their input to test for name collisions.
CONFLICTING_COLUMNS = (
    "row salt count n score size draw text_key row_key stays rest template tree".split()
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


class TextGenerator:
    """Generate deterministic text from syllables, with a few common words and many rare ones."""

    def __init__(
        self, seed=0, syllables="th er on an re he in ed nd ha at en es or nt ea ti st"
    ):
        self.random = random.Random(seed)
        self._syllables = syllables.split()

    def word(self):
        return "".join(
            self.random.choices(self._syllables, k=self.random.choice([1, 2, 2, 3, 3]))
        )

    def text(self, n_words):
        return " ".join(self.word() for _ in range(n_words))

    def edited(self, text, n_edits):
        """Return the text after ``n_edits`` random word substitutions, insertions or deletions."""
        words = text.split(" ")
        for _ in range(n_edits):
            pos = self.random.randrange(len(words))
            words[pos : pos + 1] = self.random.choice(
                [[self.word()], [words[pos], self.word()], []]
            )
        return " ".join(words)


def table(spark, rows, schema=DOCS_SCHEMA):
    arrow_table = pa.Table.from_pydict(
        rows_to_columns(rows, schema), arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)

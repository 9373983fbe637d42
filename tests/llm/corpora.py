"""Helpers for generating small synthetic corpora."""

from random import Random

from tidelake.session import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": ["th", "er", "on", "an", "ing", "sh", "ou", "ed", "wh", "ly"],
    "south": ["ci", "ón", "ra", "que", "do", "ll", "ez", "ña", "mi", "ue"],
    "east": ["да", "ни", "ко", "ст", "ре", "вы", "же", "ло", "му", "ча"],
}

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "score spans start end length row rules group component kept words seed piece label"
    " features vector sequence_id segment n_words"
).split()


def words(rng, count, lang="north"):
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(rng, count, lang="north"):
    """Generate roughly `count` words of text, split into sentences and lines."""
    sentences = (
        words(rng, rng.randint(6, 14), lang) for _ in range(max(1, count // 10))
    )
    parts = (
        " ".join(sentence).capitalize() + rng.choice([". ", ".\n"])
        for sentence in sentences
    )
    return "".join(parts).strip()


def apply_random_edits(rng, original, n_edits):
    """Copy `original` with evenly spaced word substitutions, deletions or insertions."""
    result = list(original)
    step = len(original) // (n_edits + 1)
    for pos in reversed(range(step, step * n_edits + 1, step)):
        new_word = f"edit{rng.randrange(10**6)}"
        result[pos : pos + 1] = rng.choice([[new_word], [], [new_word, result[pos]]])
    return result


def create_documents_df(spark, texts):
    """Create a documents DataFrame from a list of texts or a dict of texts keyed by ID."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_small_df(spark, rows, "doc_id long, text string")


def collect_by_doc_id(df, *columns):
    """Collect rows as dicts of `columns` (default: all), keyed by a unique `doc_id`."""
    rows = [row.asDict(recursive=True) for row in df.collect()]
    rows_by_id = {
        row["doc_id"]: {name: row[name] for name in columns or row} for row in rows
    }
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def make_edge_case_rows():
    """Build rows covering nulls in every column, empty and very long texts, ties and duplicates."""
    rng = Random(0)
    typical = generate_text(rng, 80)
    texts = [
        None,
        "",
        " \n\t",
        "🙂",
        "1" * 200_000,
        generate_text(rng, 30_000),
        typical,
        typical,
    ]
    texts += [generate_text(rng, 80) for _ in range(8)]
    rows = [
        (n, text, "north", "web", text and len(text) or 0)
        for n, text in enumerate(texts)
    ]
    null_id_row = (None, generate_text(rng, 80), None, None, None)
    return [*rows, rows[8], rows[8], null_id_row]


def create_edge_case_documents(spark):
    df = create_small_df(spark, make_edge_case_rows(), DOCUMENT_SCHEMA)
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in CLASHING_COLUMNS))

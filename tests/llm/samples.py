"""Small test corpora. All texts, people and credentials in these tests are synthetic."""

import random

from faunaflow.llm.corpus import SCHEMAS

DOCUMENTS_SCHEMA = SCHEMAS["documents"]
# Names of the operators' output and intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = """
    rank size score key row label part block slice ids start end col cuts fingerprint text_hash
    clauses secrets personal_data selected tail_probability comparison host cohort a.b
""".split()


def generate_text(seed: int, words: int = 120) -> str:
    """Generate sentences and paragraphs of synthetic words, a few of which are very frequent."""
    rng = random.Random(seed)
    syllables = "ba de fi go lu ma ne pi ro su tä vé".split()

    def generate_word(position: int) -> str:
        text = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3])))
        return text + (
            ".\n" if position % 20 == 19 else ". " if position % 10 == 9 else " "
        )

    return "".join(map(generate_word, range(words))).strip()


def document(doc_id: int | None, text: str | None, source: str | None = "web") -> tuple:
    return doc_id, text, "en", source, None if text is None else len(text)


EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    document(None, generate_text(1)),
    document(1, None),
    document(2, ""),
    document(3, " \t\n"),
    document(4, generate_text(4), source=None),
    document(5, generate_text(5)),
    document(5, generate_text(5)),
    document(5, generate_text(6)),
    document(6, generate_text(5), source="books"),
    document(-7, "😀 İstanbul ǅ \x00 <|endoftext|>"),
    document(8, generate_text(8, words=60_000)),
    document(2**63 - 1, "x" * 200_000),
]

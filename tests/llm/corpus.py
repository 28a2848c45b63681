"""Synthetic edge-case documents for tests."""

LONG_TEXT = " ".join(f"word{i % 977} and{i % 13}." for i in range(90_000))

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "The same sentence, told twice."),
    (5, "The same sentence, told twice."),
    (6, "THE same   sentence,\ntold twice."),
    (None, "A document without a number."),
    (7, "Ünï çödé 漢字 🙂 \x00    <s> <|endoftext|> ▁"),
    (8, LONG_TEXT),
    (-9, "one"),
]

CONFLICTING_COLUMNS = "_ _key bucket doc fingerprint id keep kept key label leads member n_tokens page path score size a.b".split()

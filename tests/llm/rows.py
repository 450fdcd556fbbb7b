"""Small documents made up for the tests, with nulls, repeats and odd characters."""

ODD_TEXTS = [
    None, "", " ", "\n\t", "a", "The same text.", "The same text.", "ΑΣ και ΣΑΣ", "é é", "漢字 かな 한글",
    "👨‍👩‍👧 family", "x" * 300, "ab" * 400, "don't we'll I'M", "1,234.5 %%% $$$", "tail <|endoftext|> text",
    "nul \x00 and \x1c\x85 separators", "word " * 500,
]


def documents(spark, texts):
    """Documents with ids from 0, and columns whose names the operators use themselves."""
    rows = [(i, t, 7, "x", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, size int, content string, shard int")

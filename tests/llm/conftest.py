import pytest

SCHEMA = "doc_id long, text string, source string, digest string, label int, size string"
#: Made-up texts: copies, near copies, nulls, white space only, one word, other scripts, no letters.
LONG = " ".join(f"word{i % 97}x{i % 13} the of" for i in range(3000))
TEXTS = [
    "the cat sat on the mat and the dog lay by the door all day long", "the cat sat on the mat and the dog lay by the door all day long",
    "The CAT sat on the mat and the dog lay by the door all day long", "the cat sat on the mat and the dog lay by the door all night long",
    None, "", "", "  \n\t ", "one", "ONE", "Äpfel  und   Birnen.\n\n fallen", "漢字かな交じり文 👩‍🚀 é", "!!! ??? ...", "12,5 of 100", LONG, LONG + " end",
    "it's the dog's bone, isn't it? We'll see.", "<|endoftext|> is text here", "a" * 5000, "tab\there\x0band\x1cthere",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 3}", "x", i, None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "one", "s0", None, None, None), (None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

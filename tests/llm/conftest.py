import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept_id string, row string"


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: near copies, exact copies, a repeated row, NULLs, blanks, a very long text and
    columns whose names the operators use themselves."""
    base = [f"word{i}" for i in range(120)]
    near = [*base[:60], "changed", *base[61:]]
    texts = [" ".join(base), " ".join(near), " ".join(base).upper(), " ".join(base[::-1]), None, "", " \n\t ", "one two",
             " ".join(f"w{i * 7919 % 50021}" for i in range(30_000)), "Ünï  cödé text, it's 42. <|x|>"]
    rows = [(i, t, "en", f"s{i % 3}" if i != 3 else None, None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], (None, "no id here", None, None, None, None, None)], DOCUMENTS)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(0, 1, 0), (3, 0, 1), (3, 1, 1), (7, None, None)],
                                 "doc_id bigint, quality int, toxic int")

"""Small made-up documents with the oddities of real corpora."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, id string, mark int"


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("the of and river stone lamp green walks over under near seven old".split())
                    + pick.choice(["", "", str(pick.randint(0, 999))]) for _ in range(words))


def rows() -> list[tuple]:
    long = sentence(1, 6000)
    body = [sentence(n, 30) for n in range(12)]
    texts = [
        None, "", " \n\t ", "one", "one", "two words", "\n".join(body[:6]), "\n".join(body[:6]),
        "\n".join([body[6], *body[1:5]]), "\n".join(body[:5] + [body[7]]), long, long + " more", long.replace("river", "River", 1),
        " ".join(body[:3]) + " changed", " ".join(body[:3]), "é" * 60 + " ünï", "é" * 60 + " ünï", "a " * 300, "x" * 400,
        "\x00 zero\x00byte " + body[8], body[9] + "\r\n\r\n" + body[10], body[9],
    ]
    return [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None, "clash", i) for i, t in enumerate(texts)]


def frame(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, DOCUMENTS).repartition(3)

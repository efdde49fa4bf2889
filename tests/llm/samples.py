"""Made-up rows that several tests share."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ru", "te", "shi", "é"]) for _ in range(rng.randint(1, 5)))
                    for _ in range(n))


def odd_texts() -> list[str | None]:
    """Copies, near copies, shared passages, repeats inside a text, and empty or odd texts."""
    base, passage = prose(1, 300), prose(2, 60)
    words = base.split()
    edited = " ".join(words[:100] + ["altered"] + words[101:])
    return [
        base, None, "", "   \n\t ", base, edited, "  ".join(words), passage,
        prose(3, 40) + "\n" + passage + "\n" + prose(4, 45),
        passage + " " + prose(5, 70) + " " + passage,
        " ".join(passage.split()[:49]), " ".join(passage.split()[5:55]),
        "ha " * 200, "ha " * 120 + "ho " * 80, "ha " * 49, "x" * 400, "y" + "x" * 300,
        "naïve café   　   ünï 日本語 " * 20, "日本語 " * 120, prose(6, 51) + " " + prose(1, 300)[:900],
    ]


def documents(spark, texts, extra=()):
    rows = [(i, t, "xx", "made up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *extra], SCHEMA).repartition(5)

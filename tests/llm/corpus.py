"""Synthetic text and vector data, and reference implementations shared by the operator tests."""

import random
from collections.abc import Iterable

DOCUMENT_SCHEMA = "doc_id long, text string"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]

# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ne tu ra po si".split(),
    "bb": "sch ü ez wy qu ß dj ö".split(),
}


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int, language: str = "aa") -> str:
    """Generate ``count`` random words, grouped into sentences of up to nine words."""
    tokens = words(rng, count, language)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with those the operators use internally."""
    names = "id row label bytes count score quality toxicity lang_pred vector bucket rate copies copy kept ids start"
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in names.split() if name not in df.columns)
    )


def reference_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

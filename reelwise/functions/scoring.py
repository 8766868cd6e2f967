"""Term weights and relevance scores."""

# BM25 term frequency saturation and length normalisation parameters (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75


def tf_idf(
    frequency: str, doc_freq: str = "doc_freq", doc_count: str = "doc_count"
) -> str:
    """Compute TF-IDF as log-scaled term frequency times base-10 inverse document frequency."""
    return f"((1 + ln({frequency})) * log10({doc_count} / {doc_freq}))"


def term_importance(
    term_freq: str = "term_freq",
    doc_freq: str = "doc_freq",
    doc_count: str = "doc_count",
) -> str:
    """Score how well a term characterises a document, as raw term frequency times smoothed IDF."""
    return f"({term_freq} * (1 + ln(({doc_count} + 1) / ({doc_freq} + 1))))"


def bm25_idf(doc_freq: str = "doc_freq", doc_count: str = "doc_count") -> str:
    """Compute the non-negative variant of the BM25 inverse document frequency."""
    return f"ln(1 + ({doc_count} - {doc_freq} + 0.5D) / ({doc_freq} + 0.5D))"


def bm25_tf(
    term_freq: str = "term_freq",
    length: str = "field_length",
    avg_length: str = "avg_length",
) -> str:
    """Compute the BM25 term frequency factor, which saturates with frequency and penalises longer fields."""
    norm = f"{BM25_K1}D * ({1 - BM25_B}D + {BM25_B}D * {length} / {avg_length})"
    return f"({BM25_K1 + 1}D * {term_freq} / ({term_freq} + {norm}))"

"""Schema definitions for the corpus tables."""

from tenura.sources.schemas import SourceTable

DOCUMENTS = SourceTable(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
BENCHMARK = SourceTable("benchmark", {"item_id": "bigint", "text": "string"})
LABELS = SourceTable("labels", {"doc_id": "bigint", "toxic": "int"})
PAGES = SourceTable("pages", {"page_id": "bigint", "url": "string", "html": "string"})
CONVERSATIONS = SourceTable(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

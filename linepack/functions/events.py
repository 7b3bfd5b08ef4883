"""Classification of free-text vessel event types."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

# Case-insensitive substring that identifies each event class.
EVENT_MARKERS = {"is_departure": "DEP", "is_arrival": "ARR"}


def classify_event(event_type: Column) -> dict[str, Column]:
    """Return non-null ``is_departure`` and ``is_arrival`` flags.

    The flags are independent, so 'carrier departed' sets both. Matching is accent-sensitive, so
    'Départ' sets neither.
    """
    text = coalesce(event_type.cast("string"), lit(""))
    return {name: text.rlike(f"(?i){marker}") for name, marker in EVENT_MARKERS.items()}

"""The warehouse's transformations, from raw events to reports."""

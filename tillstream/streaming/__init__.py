"""Streaming jobs that incrementally update tables from the message stream.

These jobs use no watermarks: late events must never be dropped, and timestamps years in the future must
not cause other events to be discarded. For keys scoped to a day, such as an hour or a visit, state is stored
in warehouse tables and each micro-batch reads only the affected days. Orders and products can change at
any time, so they are tracked in Spark's on-disk state store, where each batch fetches only its own keys.
In both cases, output is append-only: a batch appends the changed rows and never rewrites existing data.
"""

"""Row-level helpers for calendars, text, vectors and measures. Row-level operations do not shuffle."""

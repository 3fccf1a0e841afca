"""DataFrame operators: windows, sessions, panes, watermarks, de-duplication, ranking."""

"""Sources and sinks: archive folders, the games table and the game topics."""

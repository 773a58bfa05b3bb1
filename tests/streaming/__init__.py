"""Tests for streaming queries under restarts, replays and failures."""

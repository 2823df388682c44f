"""Tests for :mod:`tonewire.streaming`."""

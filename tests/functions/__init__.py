"""Tests for :mod:`tonewire.functions`."""

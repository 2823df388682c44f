"""Tests for :mod:`tonewire.plans`."""

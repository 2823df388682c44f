"""Entity and sentiment models. :mod:`tonewire.models.registry` loads them by name."""

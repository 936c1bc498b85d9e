"""Command-line interface."""

from ebbtide.cli.arguments import main

__all__ = ["main"]

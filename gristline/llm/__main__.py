"""Entry point for ``python -m gristline.llm <job> ...``: the main CLI plus the corpus jobs."""

from importlib import import_module

from gristline.cli import main

if __name__ == "__main__":
    import_module("gristline.llm.jobs")
    main()

"""Run a corpus job from the command line: ``python -m casesift.llm <job> <arguments>``."""

from casesift.__main__ import discover_jobs, main
from casesift.llm import (
    boilerplate,
    decontamination,
    language,
    licenses,
    near_duplicates,
    repeats,
    tokens,
    toxicity,
    url_lists,
    vector_codes,
    vector_search,
    whitening,
)

FILTERS = (
    toxicity,
    language,
    licenses,
    url_lists,
    boilerplate,
    near_duplicates,
    decontamination,
)

if __name__ == "__main__":
    main(
        jobs=discover_jobs(
            [*FILTERS, repeats, tokens, vector_search, whitening, vector_codes]
        )
    )

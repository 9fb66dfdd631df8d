"""Reporting jobs, by subject.  Each job is a function of a ``Tables`` and its
parameters returning a DataFrame; ``load_*`` functions also write the target."""

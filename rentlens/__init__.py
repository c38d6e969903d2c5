"""rentlens: Spark jobs for rental-post triage, portal listing screening and ad placement.

The package turns stored group posts, portal pages and campaign files into
clean tables and reports.  Every job is a DataFrame transformation that Spark
plans and distributes; Python runs inside tasks only to parse stored HTML.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Send this package's functions to Python workers by value.

    Parsers and stateful stream functions run inside executor tasks; pickling
    them by value means executors need no installed copy of the package.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()

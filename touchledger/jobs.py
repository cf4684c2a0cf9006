"""Registry of jobs by name. Each job takes a SparkSession and a source, and returns a DataFrame."""

from touchledger import analytics, exchange, loading, models, plans, quality, streaming

JOBS = {
    name: getattr(package, name)
    for package in (plans, loading, quality, exchange, analytics, models, streaming)
    for name in package.__all__
}

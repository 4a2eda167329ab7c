"""DataFrame -> DataFrame building blocks composed by the jobs in ``tiffin.plans``."""

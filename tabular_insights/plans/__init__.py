"""Named jobs: warehouse, sales medallion, survey study, classifier comparison."""

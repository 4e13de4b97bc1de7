"""DataFrame-to-DataFrame operators of the n-gram model and the term count."""

"""DataFrame-to-DataFrame analyses of questions and answers."""

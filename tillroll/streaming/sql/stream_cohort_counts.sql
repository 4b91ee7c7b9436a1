-- Once it has caught up, the stream gives what the batch report gives.
${cohort_counts}

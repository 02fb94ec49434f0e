${weighted_matches},
${blend}

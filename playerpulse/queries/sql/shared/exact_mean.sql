(sum(round(sentiment_compound * 10000)) / (10000 * count(sentiment_compound)))

(round(sum(round(sentiment_compound * 10000)) / (10 * count(sentiment_compound))) / 1000)

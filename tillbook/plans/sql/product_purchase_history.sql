SELECT * FROM purchase_history WHERE nombre = 'MONITOR DRUMVEL 23.8" FHD'
